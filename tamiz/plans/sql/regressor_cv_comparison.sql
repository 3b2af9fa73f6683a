-- Each logged search's regressors at their best setting, ranked by mean R2.
WITH settings AS (
    SELECT search_id, model, setting AS best_setting, min(params) AS best_params,
           if(count(*) FILTER (in_use AND isfinite(cv_r2)) = 5, avg(cv_r2) FILTER (in_use), NULL) AS r2_mean,
           if(count(*) FILTER (in_use AND isfinite(cv_mse)) = 5, avg(cv_mse) FILTER (in_use), NULL) AS mse_mean,
           if(count(*) FILTER (in_use AND isfinite(cv_mae)) = 5, avg(cv_mae) FILTER (in_use), NULL) AS mae_mean
    FROM (SELECT DISTINCT *, fold BETWEEN 0 AND 4 AS in_use FROM cv_folds WHERE task = 'regression')
    GROUP BY ALL
), models AS (
    FROM settings
    QUALIFY row_number() OVER (
        PARTITION BY search_id, model ORDER BY round(r2_mean, 9) DESC NULLS LAST, best_setting) = 1
)
SELECT search_id, model, best_setting, best_params,
       r2_mean, sqrt(if(mse_mean >= 0, mse_mean, NULL)) AS rmse_mean, mae_mean,
       row_number() OVER (
           PARTITION BY search_id
           ORDER BY round(r2_mean, 9) DESC NULLS LAST,
                    list_position(['linreg', 'rf', 'gb', 'knn', 'svr'], model) NULLS LAST, model
       )::INT AS model_rank,
       model_rank = 1 AND r2_mean IS NOT NULL AS is_best
FROM models
