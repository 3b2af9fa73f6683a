-- Rows, nulls and distinct values of each column of the three clean tables.
-- Values are compared as text, so adding 0 first turns -0.0 into 0.0.
WITH diabetes AS (
    SELECT DISTINCT * REPLACE (
        if(isfinite(edad), edad + 0, NULL) AS edad,
        if(isfinite(weight), weight + 0, NULL) AS weight,
        if(isfinite(height), height + 0, NULL) AS height,
        if(isfinite(glucosa), glucosa + 0, NULL) AS glucosa)
    FROM diabetes_raw
), cardio AS (
    SELECT DISTINCT * REPLACE (
        if(isfinite(age), age + 0, NULL) AS age,
        if(isfinite(height), height + 0, NULL) AS height,
        if(isfinite(weight), weight + 0, NULL) AS weight,
        if(isfinite(ap_hi), ap_hi + 0, NULL) AS ap_hi,
        if(isfinite(ap_lo), ap_lo + 0, NULL) AS ap_lo)
    FROM cardio_raw
), cardiabetes AS (
    SELECT DISTINCT * REPLACE (
        if(isfinite(edad), edad + 0, NULL) AS edad,
        if(isfinite(cintura), cintura + 0, NULL) AS cintura,
        if(isfinite(pas), pas + 0, NULL) AS pas,
        if(isfinite(pad), pad + 0, NULL) AS pad,
        if(isfinite(hba1c), hba1c + 0, NULL) AS hba1c,
        if(isfinite(colesterol_total), colesterol_total + 0, NULL) AS colesterol_total,
        if(isfinite(trigliceridos), trigliceridos + 0, NULL) AS trigliceridos,
        if(isfinite(fumador), fumador + 0, NULL) AS fumador,
        if(isfinite(imc), imc + 0, NULL) AS imc)
    FROM cardiabetes_raw
), cells AS (
    SELECT 'diabetes' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM diabetes) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cardio' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cardio) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cardiabetes' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cardiabetes) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), sizes(dataset, rows_in) AS (
    SELECT 'diabetes', count(*) FROM diabetes_raw
    UNION ALL SELECT 'cardio', count(*) FROM cardio_raw
    UNION ALL SELECT 'cardiabetes', count(*) FROM cardiabetes_raw
)
SELECT dataset, column_name, rows_in, count(*) AS rows_out, count(*) - count(clean) AS n_null,
       count(DISTINCT clean) AS n_distinct
FROM (SELECT *, nullif(regexp_replace(value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS clean FROM cells)
JOIN sizes USING (dataset)
GROUP BY ALL
