-- Exact clipping bounds of every laboratory test, and what they would clip.
WITH results AS (
    SELECT sample_id, column_name, if(isfinite(value), value, NULL) AS value
    FROM (SELECT * EXCLUDE (clinic_id, muestra, ayuno) FROM lab_panel)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sample_id))))
), bounds AS (
    SELECT *, q1 - factor * (q3 - q1) AS lower_bound, q3 + factor * (q3 - q1) AS upper_bound
    FROM (SELECT column_name, unnest([1.5, 3]::DOUBLE[]) AS factor, count(value) AS n,
                 quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
          FROM results
          GROUP BY column_name)
)
SELECT bounds.*,
       count(*) FILTER (lower_bound - value > 1e-7) AS n_below,
       count(*) FILTER (value - upper_bound > 1e-7) AS n_above,
       avg(least(greatest(value, lower_bound), upper_bound)) FILTER (value IS NOT NULL) AS clipped_mean
FROM bounds JOIN results USING (column_name)
GROUP BY ALL
