-- Each logged search's classifiers at their best setting, ranked by mean AUC.
WITH settings AS (
    SELECT search_id, model, setting AS best_setting, min(params) AS best_params,
           if(count(*) FILTER (in_use AND isfinite(cv_auc)) = 5, avg(cv_auc) FILTER (in_use), NULL) AS auc_mean,
           if(count(*) FILTER (in_use AND isfinite(cv_f1)) = 5, avg(cv_f1) FILTER (in_use), NULL) AS f1_mean,
           if(count(*) FILTER (in_use AND isfinite(cv_accuracy)) = 5, avg(cv_accuracy) FILTER (in_use), NULL)
               AS accuracy_mean,
           if(count(*) FILTER (in_use AND isfinite(cv_precision)) = 5, avg(cv_precision) FILTER (in_use), NULL)
               AS precision_mean,
           if(count(*) FILTER (in_use AND isfinite(cv_recall)) = 5, avg(cv_recall) FILTER (in_use), NULL) AS recall_mean
    FROM (SELECT DISTINCT *, fold BETWEEN 0 AND 4 AS in_use FROM cv_folds WHERE task = 'classification')
    GROUP BY ALL
), models AS (
    FROM settings
    QUALIFY row_number() OVER (
        PARTITION BY search_id, model ORDER BY round(auc_mean, 9) DESC NULLS LAST, best_setting) = 1
)
SELECT search_id, model, best_setting, best_params,
       auc_mean, f1_mean, accuracy_mean, precision_mean, recall_mean,
       row_number() OVER (
           PARTITION BY search_id
           ORDER BY round(auc_mean, 9) DESC NULLS LAST,
                    list_position(['logreg', 'rf', 'gb', 'svc', 'knn'], model) NULLS LAST, model
       )::INT AS model_rank,
       model_rank = 1 AND auc_mean IS NOT NULL AS is_best
FROM models
