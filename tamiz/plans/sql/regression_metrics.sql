-- The errors of each method of estimating the body mass index.
SELECT model, count(*) AS n, avg(abs(y_true - y_pred)) AS mae, avg(pow(y_true - y_pred, 2)) AS mse, sqrt(mse) AS rmse,
       if(min(y_true) = max(y_true), bool_and(y_true = y_pred)::DOUBLE, 1 - mse / var_pop(y_true)) AS r2,
       least(min(y_true), min(y_pred)) AS line_min, greatest(max(y_true), max(y_pred)) AS line_max
FROM (SELECT DISTINCT * FROM imc_estimates WHERE isfinite(y_true) AND isfinite(y_pred))
GROUP BY model
