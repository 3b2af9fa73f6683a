-- Each clinic's undiagnosed patients at or above the cheapest threshold, most urgent first.
WITH usable AS (
    SELECT DISTINCT * FROM risk_scores
    WHERE isfinite(probability) AND probability BETWEEN 0 AND 1 AND outcome IN (0, 1)
), steps AS (
    SELECT dataset, model, probability AS threshold, sum(outcome) AS pos, sum(1 - outcome) AS neg
    FROM usable
    GROUP BY ALL
), sweep AS (
    SELECT *, (sum(pos) OVER down)::BIGINT AS tp, (sum(neg) OVER down)::BIGINT AS fp,
           (sum(pos) OVER own - tp)::BIGINT AS fn, (sum(neg) OVER own - fp)::BIGINT AS tn
    FROM steps
    WINDOW own AS (PARTITION BY dataset, model), down AS (PARTITION BY dataset, model ORDER BY threshold DESC)
), cheapest AS (
    FROM sweep QUALIFY row_number() OVER (PARTITION BY dataset, model ORDER BY 10 * fn + 2 * fp, threshold) = 1
), referred AS (
    FROM risk_scores JOIN cheapest USING (dataset, model)
    WHERE outcome IS NULL AND patient_id IS NOT NULL AND clinic_id IS NOT NULL
      AND isfinite(probability) AND probability BETWEEN threshold AND 1
    QUALIFY row_number() OVER (PARTITION BY clinic_id, patient_id ORDER BY probability DESC, score_id) = 1
)
SELECT clinic_id, patient_id, clinic_name,
       row_number() OVER (PARTITION BY clinic_id ORDER BY probability DESC, patient_id) AS priority,
       score_id, dataset, model, probability, threshold
FROM referred LEFT JOIN clinics USING (clinic_id)
