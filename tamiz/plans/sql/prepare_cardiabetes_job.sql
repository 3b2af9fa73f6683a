-- The combined records, clipped, with their best usable target and active indicators.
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
), clean AS (
    SELECT record_id, clinic_id, visit_date, edad, cintura, pas, pad, hba1c, colesterol_total, trigliceridos,
           fumador, imc,
           nullif(regexp_replace(
               COLUMNS(['sexo', 'actividad', 'riesgo_cardiovascular', 'diabetes']),
               '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
    FROM cardiabetes
), numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM clean
), numbers AS (
    SELECT *, quantile_cont(value, [0.25, 0.75]) OVER (PARTITION BY name) AS q
    FROM (SELECT row_no, edad, cintura, pas, pad, hba1c, colesterol_total, trigliceridos, fumador, imc FROM numbered)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_no))))
), clipped AS (
    PIVOT (SELECT row_no, name,
                  if(value IS NULL, NULL, least(greatest(value, 4 * q[1] - 3 * q[2]), 4 * q[2] - 3 * q[1])) AS value
           FROM numbers)
    ON name IN (edad, cintura, pas, pad, hba1c, colesterol_total, trigliceridos, fumador, imc) USING any_value(value)
), texts AS (
    SELECT *, min(value) OVER own AS baseline, count(DISTINCT value) OVER own AS n_values
    FROM (UNPIVOT numbered ON sexo, actividad, riesgo_cardiovascular, diabetes)
    WHERE name != 'diabetes' OR (SELECT count(DISTINCT diabetes) FROM clean) != 2
    WINDOW own AS (PARTITION BY name)
), indicators AS (
    SELECT row_no, list_sort(list(name || '_' || value)) AS dummies
    FROM texts
    WHERE n_values <= 20 AND value != baseline
    GROUP BY row_no
), targets AS (
    SELECT row_no, record_id, if(count(DISTINCT diabetes) OVER () = 2, 'diabetes', 'riesgo_alto') AS target_name,
           CASE WHEN target_name = 'riesgo_alto' THEN if(lower(riesgo_cardiovascular) = 'alto', 1, 0)
                WHEN lower(diabetes) IN ('yes', 'y', 'true', 't', 'si', 'sí', '1') THEN 1
                WHEN lower(diabetes) IN ('no', 'n', 'false', 'f', '0') THEN 0 END AS target
    FROM numbered
)
SELECT record_id, edad, cintura, pas, pad, hba1c, colesterol_total, trigliceridos, fumador, imc,
       CASE WHEN edad <= 30 THEN '<=30' WHEN edad <= 45 THEN '31-45'
            WHEN edad <= 60 THEN '46-60' WHEN edad > 60 THEN '60+' END AS age_bin,
       target_name, target, coalesce(dummies, []) AS dummies
FROM clipped JOIN targets USING (row_no) LEFT JOIN indicators USING (row_no)
