-- The diabetes records, clipped, with their features, proxy target and active indicators.
WITH diabetes AS (
    SELECT DISTINCT * REPLACE (
        if(isfinite(edad), edad, NULL) AS edad,
        if(isfinite(weight), weight, NULL) AS weight,
        if(isfinite(height), height, NULL) AS height,
        if(isfinite(glucosa), glucosa, NULL) AS glucosa)
    FROM diabetes_raw
), clean AS (
    SELECT record_id, clinic_id, visit_date, edad, weight, height, glucosa,
           nullif(regexp_replace(
               COLUMNS(['sexo', 'hba1c', 'antecedentes', 'actividad', 'notas', 'tipo_diabetes']),
               '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
    FROM diabetes
), numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * REPLACE (
        replace(if(hba1c SIMILAR TO '[+-]?[0-9]+([.,][0-9]+)?', hba1c, NULL), ',', '.')::DOUBLE AS hba1c)
    FROM clean
), numbers AS (
    SELECT *, quantile_cont(value, [0.25, 0.75]) OVER (PARTITION BY name) AS q
    FROM (SELECT row_no, edad, weight, height, glucosa, hba1c FROM numbered)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_no))))
), clipped AS (
    PIVOT (SELECT row_no, name,
                  if(value IS NULL, NULL, least(greatest(value, 4 * q[1] - 3 * q[2]), 4 * q[2] - 3 * q[1])) AS value
           FROM numbers)
    ON name IN (edad, weight, height, glucosa, hba1c) USING any_value(value)
), texts AS (
    SELECT *, min(value) OVER own AS baseline, count(DISTINCT value) OVER own AS n_values
    FROM (UNPIVOT numbered ON sexo, antecedentes, actividad, notas, tipo_diabetes)
    WINDOW own AS (PARTITION BY name)
), indicators AS (
    SELECT row_no, list_sort(list(name || '_' || value)) AS dummies
    FROM texts
    WHERE n_values <= 20 AND value != baseline
    GROUP BY row_no
)
SELECT record_id, edad, weight, height, glucosa, hba1c, weight / nullif(pow(height / 100, 2), 0) AS bmi,
       CASE WHEN edad <= 30 THEN '<=30' WHEN edad <= 45 THEN '31-45'
            WHEN edad <= 60 THEN '46-60' WHEN edad > 60 THEN '60+' END AS age_bin,
       if(hba1c >= 6.5, 1, 0) AS diabetes_proxy, coalesce(dummies, []) AS dummies
FROM clipped
JOIN (SELECT row_no, record_id FROM numbered) USING (row_no)
LEFT JOIN indicators USING (row_no)
