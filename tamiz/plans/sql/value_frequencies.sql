-- Every value of the cardiovascular categories with its count and percentage.
WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT gender, smoke, alco, active, riesgo_cardiovascular, cardio::VARCHAR AS cardio FROM cardio_raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       row_number() OVER (
           PARTITION BY column_name ORDER BY if(column_name = 'cardio', try_cast(value AS INT), 0), value
       ) - 1 AS position,
       value, n, round_even(10000 * n / sum(n) OVER (PARTITION BY column_name), 0) / 100 AS percent
FROM counts
