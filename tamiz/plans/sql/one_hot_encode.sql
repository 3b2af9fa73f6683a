-- The diabetes records, one-hot encoded by the categories seen before 2025.
WITH cells AS (
    SELECT record_id, visit_date, unnest([1, 2, 3]) AS block,
           unnest([nullif(regexp_replace(raw, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
                   FOR raw IN [sexo, antecedentes, actividad]]) AS value
    FROM (SELECT DISTINCT * FROM diabetes_raw)
), categories AS (
    SELECT DISTINCT block, value AS category, true AS is_learnt FROM cells WHERE visit_date < DATE '2025-01-01'
), entries AS (
    SELECT *, (value IS NOT DISTINCT FROM category)::INT AS entry FROM cells LEFT JOIN categories USING (block)
)
SELECT record_id,
       coalesce(list(entry ORDER BY block, category NULLS LAST) FILTER (is_learnt), []) AS encoded,
       (3 - count(*) FILTER (is_learnt AND entry = 1))::INT AS n_unknown
FROM entries
GROUP BY record_id
