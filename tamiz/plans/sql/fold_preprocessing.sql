-- Each fold's imputation and scaling, fitted on the other folds.
WITH cardiabetes AS (
    SELECT DISTINCT * REPLACE (
        if(isfinite(edad), edad, NULL) AS edad,
        if(isfinite(cintura), cintura, NULL) AS cintura,
        if(isfinite(pas), pas, NULL) AS pas,
        if(isfinite(pad), pad, NULL) AS pad,
        if(isfinite(hba1c), hba1c, NULL) AS hba1c,
        if(isfinite(colesterol_total), colesterol_total, NULL) AS colesterol_total,
        if(isfinite(trigliceridos), trigliceridos, NULL) AS trigliceridos,
        if(isfinite(fumador), fumador, NULL) AS fumador,
        if(isfinite(imc), imc, NULL) AS imc)
    FROM cardiabetes_raw
), cells AS (
    SELECT unnest([0, 1, 2, 3, 4]) AS fold, (record_id % 5 + 5) % 5 AS own_fold, column_name, value
    FROM cardiabetes UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (edad, cintura, pas, pad, hba1c, colesterol_total, trigliceridos, fumador))
), filled AS (
    SELECT *, median(if(fold != own_fold, value, NULL)) OVER (PARTITION BY fold, column_name) AS fill_value,
           if(fold != own_fold, coalesce(value, fill_value), NULL) AS training,
           if(fold = own_fold, coalesce(value, fill_value), NULL) AS held_out
    FROM cells
)
SELECT fold, column_name, count(*) FILTER (fold != own_fold) AS n_train, fill_value,
       avg(training) AS train_mean, stddev_pop(training) AS train_std,
       (avg(held_out) - train_mean) / if(min(training) = max(training), 1, train_std) AS held_out_mean
FROM filled
GROUP BY fold, column_name, fill_value
