-- Twenty equal bins for every laboratory test that has results.
WITH results AS (
    SELECT sample_id, column_name, if(isfinite(value), value, NULL) AS value
    FROM (SELECT * EXCLUDE (clinic_id, muestra, ayuno) FROM lab_panel)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sample_id))))
), ranges AS (
    SELECT column_name, min(value) AS low, max(value) AS high,
           if(low = high, low - 0.5, low) AS start, if(low = high, 1, high - low) AS span
    FROM results
    WHERE value IS NOT NULL
    GROUP BY column_name
), filled_bins AS (
    SELECT column_name, if(low = high, 10, least(19, floor(20 * (value - low) / (high - low)))) AS bin,
           count(*) AS n
    FROM results JOIN ranges USING (column_name)
    WHERE value IS NOT NULL
    GROUP BY ALL
), bins AS (
    SELECT column_name, bin::INT AS bin, start + span * bin / 20 AS bin_low,
           start + span * (bin + 1) / 20 AS bin_high, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(20)) AS bin FROM ranges) LEFT JOIN filled_bins USING (column_name, bin)
)
SELECT * FROM bins
