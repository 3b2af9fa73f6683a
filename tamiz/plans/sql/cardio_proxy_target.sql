-- The cardiovascular risk label that pressure, cholesterol and glucose give.
WITH cardio AS (
    SELECT DISTINCT * REPLACE (
        if(isfinite(age), age, NULL) AS age,
        if(isfinite(height), height, NULL) AS height,
        if(isfinite(weight), weight, NULL) AS weight,
        if(isfinite(ap_hi), ap_hi, NULL) AS ap_hi,
        if(isfinite(ap_lo), ap_lo, NULL) AS ap_lo)
    FROM cardio_raw
), trimmed AS (
    SELECT record_id, received_at, ap_hi, ap_lo,
           regexp_replace(COLUMNS(['cholesterol', 'glucose']), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    FROM cardio
), tested AS (
    SELECT record_id, received_at, [
        ap_hi >= 140,
        ap_lo >= 90,
        replace(if(cholesterol SIMILAR TO '[+-]?[0-9]+([.,][0-9]+)?', cholesterol, NULL), ',', '.')::DOUBLE >= 240,
        replace(if(glucose SIMILAR TO '[+-]?[0-9]+([.,][0-9]+)?', glucose, NULL), ',', '.')::DOUBLE >= 126
    ] AS conditions
    FROM trimmed
)
SELECT record_id, received_at, list_count(conditions)::INT AS n_measured,
       len([met FOR met IN conditions IF met])::INT AS n_met, (n_met > 0)::INT AS cardio_proxy
FROM tested
