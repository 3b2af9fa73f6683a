-- The 0/1 label and balanced weight of each class of the candidate targets.
WITH recorded(target, raw) AS (
    SELECT 'diabetes_raw.tipo_diabetes', tipo_diabetes::VARCHAR FROM diabetes_raw
    UNION ALL SELECT 'cardio_raw.cardio', cardio::VARCHAR FROM cardio_raw
    UNION ALL SELECT 'cardiabetes_raw.diabetes', diabetes::VARCHAR FROM cardiabetes_raw
    UNION ALL SELECT 'cardiabetes_raw.riesgo_cardiovascular', riesgo_cardiovascular::VARCHAR FROM cardiabetes_raw
), classes AS (
    SELECT target, nullif(regexp_replace(raw, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS value, count(*) AS n
    FROM recorded
    WHERE value IS NOT NULL
    GROUP BY ALL
), labelled AS (
    SELECT *, CASE WHEN bool_and(value IN ('0', '1')) OVER own THEN value = '1'
                   WHEN count(*) OVER own = 2 THEN row_number() OVER negative_first = 2
                   WHEN bool_or(value = 'No diabetes') OVER own THEN value != 'No diabetes' END::INT AS label
    FROM classes
    WINDOW own AS (PARTITION BY target),
           negative_first AS (
               PARTITION BY target
               ORDER BY lower(value) NOT IN ('no', 'no diabetes', 'negativo', 'false', 'f', '0'), value)
)
SELECT *, if(label IS NULL, NULL, sum(n) OVER (PARTITION BY target) / (2 * sum(n) OVER (PARTITION BY target, label)))
           AS class_weight
FROM labelled
