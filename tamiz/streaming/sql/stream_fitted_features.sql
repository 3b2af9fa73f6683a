-- The cardiovascular rows, filled and clipped by the rows received before 2025, with their features.
WITH cells AS MATERIALIZED (
    SELECT row_no, record_id, received_at, name, if(isfinite(value), value, NULL) AS value
    FROM (SELECT row_number() OVER () AS row_no, * FROM cardio_raw)
    UNPIVOT INCLUDE NULLS (value FOR name IN (age, height, weight, ap_hi, ap_lo))
), history AS (
    SELECT name, quantile_cont(value, 0.25) AS q1, median(value) AS q2, quantile_cont(value, 0.75) AS q3
    FROM cells
    WHERE epoch(received_at) < epoch(DATE '2025-01-01')
    GROUP BY name
), prepared AS (
    PIVOT (SELECT row_no, record_id, received_at, name,
                  if(value IS NULL, q2, least(greatest(value, q1 - 3 * (q3 - q1)), q3 + 3 * (q3 - q1))) AS value
           FROM cells LEFT JOIN history USING (name))
    ON name IN (age, height, weight, ap_hi, ap_lo) USING any_value(value)
)
SELECT * EXCLUDE (row_no), weight / nullif(pow(height / 100, 2), 0) AS bmi,
       CASE WHEN age <= 30 THEN '<=30' WHEN age <= 45 THEN '31-45'
            WHEN age <= 60 THEN '46-60' WHEN age > 60 THEN '60+' END AS age_bin
FROM prepared
