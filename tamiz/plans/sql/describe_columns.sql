-- Descriptive statistics of the raw cardiovascular columns.
WITH texts AS (
    SELECT column_name, value, count(value) AS copies
    FROM (SELECT gender, cholesterol, glucose, smoke, alco, active, riesgo_cardiovascular, notas FROM cardio_raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
), numbers AS (
    SELECT column_name, if(isfinite(value), value, NULL) AS value
    FROM (SELECT age, height, weight, ap_hi, ap_lo, cardio::DOUBLE AS cardio FROM cardio_raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, sum(copies)::BIGINT AS n, count(value) AS n_unique,
       first(value ORDER BY copies DESC, value) AS top_value, nullif(max(copies), 0) AS top_count
FROM texts
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, median(value) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value
FROM numbers
GROUP BY column_name
