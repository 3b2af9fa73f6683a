"""Classification and regression metrics, computed for many models at once.

Classification input has a 0/1 `label` and a `score`; regression input has `y_true` and `y_pred`.
`keys` are the grouping columns that identify each model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tamiz.functions import numeric, sql
from tamiz.operators import columns
from tamiz.operators.ordering import SortedGroups
from tamiz.settings import ScreeningSettings

# Scores at or above this value are predicted positive, unless a cost-based threshold is used.
DEFAULT_THRESHOLD = 0.5

# SQL for the standard classification metrics, given the columns tp, fp, fn and tn.
RATE_EXPRESSIONS = {
    "accuracy": numeric.share("tp + tn", "tp + fp + fn + tn"),
    "precision": numeric.share("tp", "tp + fp"),
    "recall": numeric.share("tp", "tp + fn"),
    "f1": numeric.share("2 * tp", "2 * tp + fp + fn"),
}

# ROC AUC as an aggregate over a threshold sweep: for each negative, count the positives ranked above it.
AUC_SQL = "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg))"


def confusion_conditions(threshold: float = DEFAULT_THRESHOLD) -> dict[str, str]:
    """Return SQL predicates for true negatives, false positives, false negatives and true positives."""
    predicted_positive = f"score >= {sql.literal(threshold)}"
    return {
        "tn": f"label = 0 AND NOT {predicted_positive}",
        "fp": f"label = 0 AND {predicted_positive}",
        "fn": f"label = 1 AND NOT {predicted_positive}",
        "tp": f"label = 1 AND {predicted_positive}",
    }


def error_cost(
    screening: ScreeningSettings, fn_sql: str = "fn", fp_sql: str = "fp"
) -> str:
    return f"({screening.missed_case_cost} * {fn_sql} + {screening.needless_referral_cost} * {fp_sql})"


def compute_confusion_metrics(
    scores: DataFrame, keys: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix counts and the metrics derived from them."""
    counts = {
        name: f"count_if({condition})"
        for name, condition in confusion_conditions(threshold).items()
    }
    return columns.assign(
        scores.groupBy(*keys).agg(*sql.columns(n="count(*)", **counts)),
        RATE_EXPRESSIONS,
    )


def _sweep_thresholds(scores: DataFrame, keys: Sequence[str]) -> SortedGroups:
    """Return one row per distinct score, with class counts at that score (`pos`, `neg`) and at or above it (`tp`, `fp`)."""
    score_counts = scores.groupBy(*keys, "score").agg(
        *sql.columns(pos="count_if(label = 1)", neg="count_if(label = 0)")
    )
    return SortedGroups.of(score_counts, keys, ["score DESC"]).running(
        tp="pos", fp="neg"
    )


def compute_roc_auc(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, giving ties half weight. The AUC is null if either class is absent."""
    aggregates = sql.columns(
        n_pos="sum(pos)", n_neg="sum(neg)", n_thresholds="count(*)", auc=AUC_SQL
    )
    return _sweep_thresholds(scores, keys).rows.groupBy(*keys).agg(*aggregates)


def compute_classification_metrics(
    scores: DataFrame, keys: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the exact `auc`, plus the confusion counts and derived metrics at `threshold`, in one sweep."""
    predicted_positive = f"score >= {sql.literal(threshold)}"
    aggregates = sql.columns(
        auc=AUC_SQL,
        tn=f"sum(IF({predicted_positive}, 0, neg))",
        fp=f"sum(IF({predicted_positive}, neg, 0))",
        fn=f"sum(IF({predicted_positive}, 0, pos))",
        tp=f"sum(IF({predicted_positive}, pos, 0))",
    )
    return columns.assign(
        _sweep_thresholds(scores, keys).rows.groupBy(*keys).agg(*aggregates),
        RATE_EXPRESSIONS,
    )


def find_min_cost_threshold(
    scores: DataFrame, keys: Sequence[str], screening: ScreeningSettings
) -> DataFrame:
    """Return the minimum-cost referral threshold and its confusion counts, choosing the lowest threshold on ties.

    The same sweep computes the exact `auc` and `cost_at_half`, the cost at the default threshold.
    """
    candidates = columns.assign(
        _sweep_thresholds(scores, keys).rows,
        {"fn": "tp_total - tp", "tn": "fp_total - fp"},
    )
    cutoff = sql.literal(DEFAULT_THRESHOLD)
    aggregates = sql.columns(
        best=f"min(struct({error_cost(screening)} AS cost, score AS threshold, tp, fp, fn, tn))",
        cost_at_half=f"sum({error_cost(screening, f'IF(score < {cutoff}, pos, 0)', f'IF(score < {cutoff}, 0, neg)')})",
        auc=AUC_SQL,
    )
    best_fields = [
        f"best.{name}" for name in ("threshold", "tp", "fp", "fn", "tn", "cost")
    ]
    return (
        candidates.groupBy(*keys)
        .agg(*aggregates)
        .select(*keys, *best_fields, "cost_at_half", "auc")
    )


def roc_points(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ROC curve from (0, 0), dropping intermediate points between equal steps. Requires both classes."""
    step = "struct(pos, neg)"
    is_corner = f"tp + fp = pos + neg OR NOT next_step <=> {step}"
    steps = _sweep_thresholds(scores, keys).following("next_step", step)
    corners = steps.where(f"least(tp_total, fp_total) > 0 AND ({is_corner})")
    point = "struct(number AS point, score AS threshold, tp, fp)"
    origin = "struct(0L AS point, double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    points = corners.running(number="1").rows.selectExpr(
        *keys,
        "tp_total",
        "fp_total",
        f"inline(IF(number = 1, array({origin}, {point}), array({point})))",
    )
    return points.selectExpr(
        *keys,
        "point",
        "threshold",
        "tp",
        "fp",
        "tp / tp_total AS tpr",
        "fp / fp_total AS fpr",
    )


def compute_regression_metrics(
    predictions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute MAE, MSE, RMSE, R2 and the endpoints of the identity line.

    For a constant target, R2 is 1 if every prediction is exact and 0 otherwise.
    """
    mse_sql = "avg((y_true - y_pred) * (y_true - y_pred))"
    aggregates = sql.columns(
        n="count(*)",
        mae="avg(abs(y_true - y_pred))",
        mse=mse_sql,
        rmse=f"sqrt({mse_sql})",
        r2=f"IF(min(y_true) = max(y_true), double(every(y_true = y_pred)), 1 - try_divide({mse_sql}, var_pop(y_true)))",
        line_min="min(least(y_true, y_pred))",
        line_max="max(greatest(y_true, y_pred))",
    )
    return predictions.groupBy(*keys).agg(*aggregates)
