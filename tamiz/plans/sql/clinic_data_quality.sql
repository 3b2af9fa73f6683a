-- Rows, repeats, nulls and outliers of the cardiovascular records by clinic.
WITH cardio AS (
    SELECT * REPLACE (
        if(isfinite(age), age, NULL) AS age,
        if(isfinite(height), height, NULL) AS height,
        if(isfinite(weight), weight, NULL) AS weight,
        if(isfinite(ap_hi), ap_hi, NULL) AS ap_hi,
        if(isfinite(ap_lo), ap_lo, NULL) AS ap_lo)
    FROM cardio_raw
), counted AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM (SELECT *, count(*) AS copies FROM cardio GROUP BY ALL)
), empty_cells AS (
    SELECT row_no::BIGINT AS row_no, count(*) - count(value) AS n_empty
    FROM (SELECT COLUMNS(*)::VARCHAR FROM counted)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_no))))
    GROUP BY ALL
), quartiles AS (
    SELECT name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM (UNPIVOT cardio ON age, height, weight, ap_hi, ap_lo)
    GROUP BY name
), outliers AS (
    SELECT DISTINCT row_no, true AS is_outlier
    FROM (UNPIVOT counted ON age, height, weight, ap_hi, ap_lo) JOIN quartiles USING (name)
    WHERE greatest(q1 - 3 * (q3 - q1) - value, value - (q3 + 3 * (q3 - q1))) > 1e-7
), delivered AS (
    SELECT clinic_id, sum(copies) AS n_rows, sum(copies - 1) AS n_duplicates, sum(copies * n_empty) AS n_nulls,
           sum(copies) FILTER (is_outlier) AS n_outlier_rows
    FROM counted JOIN empty_cells USING (row_no) LEFT JOIN outliers USING (row_no)
    GROUP BY clinic_id
), listed AS (
    SELECT clinic_id, clinic_name, if(COLUMNS('^n_') IS NULL, 0, COLUMNS('^n_'))::BIGINT
    FROM delivered FULL JOIN clinics USING (clinic_id)
)
SELECT *,
       (SELECT median(ap_hi) FROM cardio WHERE cardio.clinic_id IS NOT DISTINCT FROM listed.clinic_id) AS median_ap_hi
FROM listed
