-- Each risk model's confusion counts, rates and error cost by UTC day.
WITH usable AS (
    SELECT DISTINCT * FROM risk_scores
    WHERE isfinite(probability) AND probability BETWEEN 0 AND 1 AND outcome IN (0, 1)
)
SELECT dataset, model, make_timestamp(epoch_us(scored_at))::DATE AS score_day,
       count(*) FILTER (outcome = 1 AND probability >= 0.5) AS tp,
       count(*) FILTER (outcome = 0 AND probability >= 0.5) AS fp,
       count(*) FILTER (outcome = 1 AND probability < 0.5) AS fn,
       count(*) FILTER (outcome = 0 AND probability < 0.5) AS tn,
       count(*) FILTER (epoch_us(received_at) - epoch_us(scored_at) > 86400000000) AS n_late,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       10 * fn + 2 * fp AS cost
FROM usable
GROUP BY dataset, model, score_day
