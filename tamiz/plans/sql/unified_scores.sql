-- Probabilities, scaled margins and verdicts as one score.
WITH outputs AS (
    SELECT DISTINCT score_id, dataset, model,
           if(isfinite(probability) AND probability BETWEEN 0 AND 1, probability, NULL) AS probability,
           if(isfinite(margin), margin, NULL) AS margin,
           if(verdict IN (0, 1), verdict, NULL) AS verdict
    FROM risk_scores
)
SELECT score_id, dataset, model,
       CASE WHEN probability IS NOT NULL THEN 'probability' WHEN margin IS NOT NULL THEN 'margin'
            WHEN verdict IS NOT NULL THEN 'verdict' ELSE 'none' END AS source,
       coalesce(probability,
                (margin - min(margin) OVER own) / (max(margin) OVER own - min(margin) OVER own + 1e-9),
                verdict) AS score,
       (score >= 0.5)::INT AS predicted
FROM outputs
WINDOW own AS (PARTITION BY dataset, model)
