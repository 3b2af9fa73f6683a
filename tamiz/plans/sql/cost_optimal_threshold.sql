-- Each risk model's cheapest referral threshold.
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
), at_half AS (
    SELECT dataset, model, sum(if(probability < 0.5, 10 * outcome, 2 * (1 - outcome)))::BIGINT AS cost_at_half
    FROM usable
    GROUP BY ALL
)
SELECT dataset, model, threshold, tp, fp, fn, tn, 10 * fn + 2 * fp AS cost, cost_at_half
FROM cheapest JOIN at_half USING (dataset, model)
