-- Hand-typed yes/no answers as flags, beside the answers that fit neither.
WITH answers AS (
    SELECT record_id, received_at,
           [nullif(regexp_replace(answer, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
            FOR answer IN [smoke, alco, active]] AS typed,
           [CASE WHEN lower(replace(answer, 'İ', '?')) IN ('yes', 'y', 'true', 't', 'si', 'sí', '1') THEN 1
                 WHEN lower(answer) IN ('no', 'n', 'false', 'f', '0') THEN 0 END
            FOR answer IN typed] AS flags
    FROM cardio_raw
)
SELECT record_id, received_at, flags[1] AS smoke, flags[2] AS alco, flags[3] AS active,
       [['smoke=', 'alco=', 'active='][i] || typed[i]
        FOR i IN [1, 2, 3] IF flags[i] IS NULL AND typed[i] IS NOT NULL] AS unmapped
FROM answers
