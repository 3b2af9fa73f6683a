-- Shape, repeats, emptiest columns and two-valued columns of each raw table.
-- Values are compared as text, so adding 0 first turns -0.0 into 0.0.
WITH diabetes AS (
    SELECT * REPLACE (
        if(isfinite(edad), edad + 0, NULL) AS edad,
        if(isfinite(weight), weight + 0, NULL) AS weight,
        if(isfinite(height), height + 0, NULL) AS height,
        if(isfinite(glucosa), glucosa + 0, NULL) AS glucosa)
    FROM diabetes_raw
), cardio AS (
    SELECT * REPLACE (
        if(isfinite(age), age + 0, NULL) AS age,
        if(isfinite(height), height + 0, NULL) AS height,
        if(isfinite(weight), weight + 0, NULL) AS weight,
        if(isfinite(ap_hi), ap_hi + 0, NULL) AS ap_hi,
        if(isfinite(ap_lo), ap_lo + 0, NULL) AS ap_lo)
    FROM cardio_raw
), cardiabetes AS (
    SELECT * REPLACE (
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
), layout AS (
    SELECT replace(table_name, '_raw', '') AS dataset, column_name, ordinal_position AS place, data_type
    FROM information_schema.columns
    WHERE table_name IN ('diabetes_raw', 'cardio_raw', 'cardiabetes_raw')
), profile AS (
    SELECT dataset, column_name, place, count(*) AS n, n - count(value) AS n_null, count(DISTINCT value) AS n_values
    FROM cells JOIN layout USING (dataset, column_name)
    GROUP BY dataset, column_name, place
), distinct_rows(dataset, n_distinct) AS (
    SELECT 'diabetes', count(*) FROM (SELECT DISTINCT * FROM diabetes)
    UNION ALL SELECT 'cardio', count(*) FROM (SELECT DISTINCT * FROM cardio)
    UNION ALL SELECT 'cardiabetes', count(*) FROM (SELECT DISTINCT * FROM cardiabetes)
)
SELECT dataset, true AS found, n AS n_rows, count(*)::INT AS n_cols, n - n_distinct AS n_duplicates,
       sum(n_null)::BIGINT AS n_nulls,
       list(column_name ORDER BY n_null DESC, place)[:10] AS top_null_columns,
       list(n_null ORDER BY n_null DESC, place)[:10] AS top_null_counts,
       coalesce(list(column_name ORDER BY place) FILTER (n_values = 2), [])[:12] AS binary_columns
FROM profile JOIN distinct_rows USING (dataset)
GROUP BY dataset, n, n_distinct
UNION ALL
SELECT 'followup', false, 0, 0, 0, 0, [], [], []
