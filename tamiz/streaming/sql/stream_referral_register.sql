-- Each patient's latest risk score per dataset.
SELECT patient_id, dataset, score_id, model, clinic_id, scored_at, probability, probability >= 0.5 AS refer,
       max(probability) OVER (PARTITION BY patient_id, dataset) AS max_probability
FROM risk_scores
WHERE patient_id IS NOT NULL AND isfinite(probability) AND probability BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY patient_id, dataset ORDER BY scored_at DESC, score_id DESC) = 1
