-- A profile of the double and string columns of the three feature tables.
WITH diabetes AS (
    SELECT DISTINCT * REPLACE (
        if(isfinite(edad), edad, NULL) AS edad,
        if(isfinite(weight), weight, NULL) AS weight,
        if(isfinite(height), height, NULL) AS height,
        if(isfinite(glucosa), glucosa, NULL) AS glucosa)
    FROM diabetes_raw
), cardio AS (
    SELECT DISTINCT * REPLACE (
        if(isfinite(age), age, NULL) AS age,
        if(isfinite(height), height, NULL) AS height,
        if(isfinite(weight), weight, NULL) AS weight,
        if(isfinite(ap_hi), ap_hi, NULL) AS ap_hi,
        if(isfinite(ap_lo), ap_lo, NULL) AS ap_lo)
    FROM cardio_raw
), cardiabetes AS (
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
), cells AS MATERIALIZED (
    SELECT 'diabetes' AS dataset, *
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM diabetes)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL
    SELECT 'cardio' AS dataset, *
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM cardio)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL
    SELECT 'cardiabetes' AS dataset, *
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM cardiabetes)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), layout AS (
    SELECT replace(table_name, '_raw', '') AS dataset, column_name, ordinal_position AS place, data_type
    FROM information_schema.columns
    WHERE table_name IN ('diabetes_raw', 'cardio_raw', 'cardiabetes_raw')
), trimmed AS (
    SELECT *, nullif(regexp_replace(raw, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS text
    FROM cells JOIN layout USING (dataset, column_name)
    WHERE data_type IN ('DOUBLE', 'VARCHAR')
), typed AS (
    SELECT *, data_type = 'DOUBLE' OR bool_and(text SIMILAR TO '[+-]?[0-9]+([.,][0-9]+)?') OVER own AS is_number
    FROM trimmed
    WINDOW own AS (PARTITION BY dataset, column_name)
), parsed AS (
    SELECT *, replace(if(is_number, text, NULL), ',', '.')::DOUBLE AS value,
           quantile_cont(value, [0.25, 0.75]) OVER (PARTITION BY dataset, column_name) AS q
    FROM typed
), clean AS (
    SELECT dataset, row_no, column_name, is_number, text,
           if(value IS NULL, NULL, least(greatest(value, 4 * q[1] - 3 * q[2]), 4 * q[2] - 3 * q[1])) AS value
    FROM parsed
), features AS (
    FROM clean
    UNION ALL BY NAME
    SELECT dataset, 'bmi' AS column_name, true AS is_number, w.value / nullif(pow(h.value / 100, 2), 0) AS value
    FROM clean AS w JOIN clean AS h USING (dataset, row_no)
    WHERE w.column_name = 'weight' AND h.column_name = 'height'
    UNION ALL BY NAME
    SELECT dataset, 'age_bin' AS column_name, text FROM clean WHERE clean.column_name IN ('age', 'edad')
)
SELECT dataset, column_name, if(is_number, 'double', 'string') AS data_type, count(*) AS n_rows,
       count(*) FILTER (text IS NULL AND value IS NULL) AS n_null,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM features
GROUP BY ALL
