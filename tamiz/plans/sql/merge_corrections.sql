-- The current version of each cardiovascular record.
WITH cardio AS (
    SELECT * REPLACE (
        if(isfinite(age), age, NULL) AS age,
        if(isfinite(height), height, NULL) AS height,
        if(isfinite(weight), weight, NULL) AS weight,
        if(isfinite(ap_hi), ap_hi, NULL) AS ap_hi,
        if(isfinite(ap_lo), ap_lo, NULL) AS ap_lo)
    FROM cardio_raw
)
SELECT record_id, min(received_at) OVER (PARTITION BY record_id) AS first_received_at, received_at, ap_hi, ap_lo, weight
FROM cardio
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY received_at DESC, ap_hi DESC NULLS LAST, ap_lo DESC NULLS LAST, weight DESC NULLS LAST) = 1
