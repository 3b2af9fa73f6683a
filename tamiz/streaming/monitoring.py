"""Monitoring tables updated incrementally from the risk score stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions import sql
from tamiz.operators import columns, evaluation
from tamiz.plans.inputs import HAS_PROBABILITY, RISK_MODEL_KEYS, select_valid_scores
from tamiz.settings import DEFAULTS, Settings
from tamiz.sources.keyed_table import UpsertTable
from tamiz.sources.workspace import Layer, Workspace
from tamiz.streaming.runner import deduplicate_stream, for_each_batch, read_stream

__all__ = ["stream_daily_confusion", "stream_monthly_auc", "stream_referral_register"]

# Probabilities in the same bin differ by less than 0.001 and count as ties in the monthly AUC.
AUC_BINS = 1024

_MICROS_PER_DAY = 86_400_000_000
_SCORE_DAY = (
    f"date_from_unix_date(int(floor(unix_micros(scored_at) / {_MICROS_PER_DAY}BD)))"
)


def _upsert_stream(
    updates_df: DataFrame,
    workspace: Workspace,
    name: str,
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    table = UpsertTable(
        workspace.spark,
        workspace.path(Layer.MODEL_OUTPUT, name),
        updates_df.schema,
        combine,
    )
    for_each_batch(updates_df, workspace, name, table.upsert)
    return table.read()


def stream_referral_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the latest risk score and referral flag for each patient and dataset.

    A late-arriving older score never overwrites a newer one, but still counts toward `max_probability`.
    """
    stream_df = read_stream(spark, data_dir, "risk_scores", settings.files_per_batch)
    keys = ["patient_id", "dataset"]
    value_cols = ["score_id", "model", "clinic_id", "scored_at", "probability", "refer"]
    derived_exprs = {
        "refer": f"probability >= {evaluation.DEFAULT_THRESHOLD}",
        "max_probability": "probability",
    }
    scores_df = columns.assign(
        stream_df.where(f"patient_id IS NOT NULL AND {HAS_PROBABILITY}"), derived_exprs
    )

    def merge_latest_scores(df: DataFrame) -> DataFrame:
        latest_expr = (
            f"max_by(struct({', '.join(value_cols)}), struct(scored_at, score_id))"
        )
        merged_df = df.groupBy(*keys).agg(
            *sql.columns(newest=latest_expr, max_probability="max(max_probability)")
        )
        return merged_df.select(*keys, "newest.*", "max_probability")

    updates_df = scores_df.select(*keys, *value_cols, "max_probability")
    return _upsert_stream(
        updates_df, Workspace(spark, out_dir), "referral_register", merge_latest_scores
    )


def _read_valid_score_stream(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    stream_df = read_stream(spark, data_dir, "risk_scores", settings.files_per_batch)
    return deduplicate_stream(
        select_valid_scores(stream_df, ["scored_at", "received_at"]), ["score_id"]
    )


def _make_sum_combiner(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a combiner that groups by `keys` and sums all other columns."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sum_exprs = {name: f"sum({name})" for name in df.columns if name not in keys}
        return df.groupBy(*keys).agg(*sql.columns(**sum_exprs))

    return sum_by_key


def stream_daily_confusion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Monitor each risk model's confusion counts, recall, precision and error cost by UTC day.

    Late-arriving scores update the row for their event date; `n_late` counts those over 24 hours late.
    """
    scores_df = _read_valid_score_stream(spark, data_dir, settings)
    confusion_conditions = evaluation.confusion_conditions()
    conditions = {name: confusion_conditions[name] for name in ("tp", "fp", "fn", "tn")}
    conditions["n_late"] = (
        f"unix_micros(received_at) - unix_micros(scored_at) > {_MICROS_PER_DAY}"
    )
    count_exprs = {
        name: f"bigint({condition})" for name, condition in conditions.items()
    }
    updates_df = scores_df.select(
        *RISK_MODEL_KEYS, *sql.columns(score_day=_SCORE_DAY, **count_exprs)
    )
    combine = _make_sum_combiner([*RISK_MODEL_KEYS, "score_day"])
    daily_df = _upsert_stream(
        updates_df, Workspace(spark, out_dir), "daily_confusion", combine
    )
    rate_exprs = {
        name: evaluation.RATE_EXPRESSIONS[name] for name in ("recall", "precision")
    }
    return columns.assign(
        daily_df, rate_exprs | {"cost": evaluation.error_cost(settings.screening)}
    )


def stream_monthly_auc(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track each risk model's AUC by UTC month and flag months below the target.

    Each month is stored as a per-class probability histogram, so storage is bounded and late-arriving
    scores only increment the bin counts.
    """
    scores_df = _read_valid_score_stream(spark, data_dir, settings)
    month_keys = [*RISK_MODEL_KEYS, "score_month"]
    updates_df = scores_df.selectExpr(
        *RISK_MODEL_KEYS,
        f"trunc({_SCORE_DAY}, 'month') AS score_month",
        f"int(score * {AUC_BINS}) AS bin",
        "bigint(label) AS pos",
        "bigint(1 - label) AS neg",
    )
    workspace = Workspace(spark, out_dir)
    bins_df = _upsert_stream(
        updates_df,
        workspace,
        "monthly_histograms",
        _make_sum_combiner([*month_keys, "bin"]),
    )
    cumulative_df = bins_df.selectExpr(
        "*",
        f"sum(pos) OVER (PARTITION BY {', '.join(month_keys)} ORDER BY bin DESC) AS tp",
    )
    monthly_df = cumulative_df.groupBy(*month_keys).agg(
        *sql.columns(n_pos="sum(pos)", n_neg="sum(neg)", auc=evaluation.AUC_SQL)
    )
    return monthly_df.selectExpr(
        "*",
        f"coalesce(auc < {sql.literal(settings.screening.desired_auc)}, false) AS below_goal",
    )
