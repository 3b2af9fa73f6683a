-- Each risk model's area under the ROC curve, from the rank sum of its ill patients.
WITH usable AS (
    SELECT DISTINCT * FROM risk_scores
    WHERE isfinite(probability) AND probability BETWEEN 0 AND 1 AND outcome IN (0, 1)
), ranked AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank
    FROM usable
    WINDOW up AS (PARTITION BY dataset, model ORDER BY probability)
), areas AS (
    SELECT dataset, model, sum(outcome)::BIGINT AS n_pos, sum(1 - outcome)::BIGINT AS n_neg,
           count(DISTINCT probability) AS n_thresholds,
           (sum(outcome * mid_rank) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
    FROM ranked
    GROUP BY dataset, model
)
SELECT * FROM areas
