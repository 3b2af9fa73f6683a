-- The distinct cardiovascular rows, trimmed.
WITH cardio AS (
    SELECT DISTINCT * REPLACE (
        if(isfinite(age), age, NULL) AS age,
        if(isfinite(height), height, NULL) AS height,
        if(isfinite(weight), weight, NULL) AS weight,
        if(isfinite(ap_hi), ap_hi, NULL) AS ap_hi,
        if(isfinite(ap_lo), ap_lo, NULL) AS ap_lo)
    FROM cardio_raw
), clean AS (
    SELECT record_id, clinic_id, measured_at, received_at, age, height, weight, ap_hi, ap_lo, cardio,
           nullif(regexp_replace(
               COLUMNS(['gender', 'cholesterol', 'glucose', 'smoke', 'alco', 'active', 'riesgo_cardiovascular',
                        'notas']),
               '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
    FROM cardio
)
SELECT record_id, clinic_id, measured_at, received_at, gender, age, height, weight, ap_hi, ap_lo, cholesterol,
       glucose, smoke, alco, active, riesgo_cardiovascular, cardio, notas
FROM clean
