-- Each risk model's confusion counts and rates at threshold 0.5.
WITH usable AS (
    SELECT DISTINCT * FROM risk_scores
    WHERE isfinite(probability) AND probability BETWEEN 0 AND 1 AND outcome IN (0, 1)
)
SELECT dataset, model, count(*) AS n,
       count(*) FILTER (outcome = 0 AND probability < 0.5) AS tn,
       count(*) FILTER (outcome = 0 AND probability >= 0.5) AS fp,
       count(*) FILTER (outcome = 1 AND probability < 0.5) AS fn,
       count(*) FILTER (outcome = 1 AND probability >= 0.5) AS tp,
       (tp + tn) / n AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM usable
GROUP BY dataset, model
