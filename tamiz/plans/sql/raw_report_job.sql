-- Each raw table's target counts and the histograms of its first nine other double columns.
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
), targets AS (
    SELECT dataset, column_name, data_type = 'VARCHAR' AS is_text
    FROM layout
    JOIN (SELECT dataset, column_name, count(DISTINCT value) AS n FROM cells GROUP BY ALL) USING (dataset, column_name)
    QUALIFY row_number() OVER (
        PARTITION BY dataset
        ORDER BY column_name = dataset DESC,
                 if(n = 2 AND data_type IN ('VARCHAR', 'INTEGER', 'DOUBLE'), place, NULL) NULLS LAST, place DESC) = 1
), classes AS (
    SELECT dataset, column_name, if(is_text, value, NULL) AS value_text, if(is_text, NULL, value)::DOUBLE AS value_low,
           count(*) AS n
    FROM cells JOIN targets USING (dataset, column_name)
    GROUP BY ALL
), charted AS (
    FROM layout ANTI JOIN targets USING (dataset, column_name)
    WHERE data_type = 'DOUBLE'
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY place) <= 9
), numbers AS (
    SELECT dataset, column_name, try_cast(value AS DOUBLE) AS value FROM cells JOIN charted USING (dataset, column_name)
), ranges AS (
    SELECT dataset, column_name, min(value) AS low, max(value) AS high,
           if(low = high, low - 0.5, low) AS start, if(low = high, 1, high - low) AS span
    FROM numbers
    WHERE value IS NOT NULL
    GROUP BY dataset, column_name
), filled_bins AS (
    SELECT dataset, column_name, if(low = high, 10, least(19, floor(20 * (value - low) / (high - low)))) AS bin,
           count(*) AS n
    FROM numbers JOIN ranges USING (dataset, column_name)
    WHERE value IS NOT NULL
    GROUP BY ALL
), bins AS (
    SELECT dataset, column_name, bin::INT AS bin, start + span * bin / 20 AS bin_low,
           start + span * (bin + 1) / 20 AS bin_high, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(20)) AS bin FROM ranges) LEFT JOIN filled_bins USING (dataset, column_name, bin)
)
SELECT dataset, column_name,
       (row_number() OVER (PARTITION BY dataset ORDER BY value_text, value_low) - 1)::INT AS position,
       true AS is_target, value_text, value_low, NULL::DOUBLE AS value_high, n
FROM classes
UNION ALL
SELECT dataset, column_name, bin, false, NULL, bin_low, bin_high, n FROM bins
