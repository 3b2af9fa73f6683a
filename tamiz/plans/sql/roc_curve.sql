-- The corners of each risk model's ROC curve.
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
), corners AS (
    FROM sweep
    WHERE tp + fn > 0 AND fp + tn > 0
    WINDOW down AS (PARTITION BY dataset, model ORDER BY threshold DESC)
    QUALIFY row_number() OVER down = 1 OR [pos, neg] IS DISTINCT FROM lead([pos, neg]) OVER down
)
SELECT dataset, model, row_number() OVER (PARTITION BY dataset, model ORDER BY threshold DESC) AS point,
       threshold, tp, fp, tp / (tp + fn) AS tpr, fp / (fp + tn) AS fpr
FROM corners
UNION
SELECT dataset, model, 0, NULL, 0, 0, 0, 0 FROM corners
