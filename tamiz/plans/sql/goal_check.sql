-- Each risk model against the screening goals, at its cheapest threshold.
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
), checked AS (
    SELECT model, dataset, threshold,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           auc,
           recall >= 0.85 AND "precision" >= 0.5 AS meets_required,
           coalesce(auc >= 0.8 AND f1 >= 0.6, false) AS meets_desired
    FROM cheapest JOIN areas USING (dataset, model)
)
SELECT *, (sum(meets_required::INT) OVER (PARTITION BY model))::INT AS datasets_met, datasets_met >= 2 AS model_passes
FROM checked
