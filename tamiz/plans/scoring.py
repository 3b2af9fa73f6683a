"""Evaluation of logged risk scores, regression estimates and model searches, plus the referral worklist."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions import numeric, sql
from tamiz.operators import columns, comparison, evaluation
from tamiz.operators.ordering import SortedGroups
from tamiz.plans.inputs import HAS_PROBABILITY, RISK_MODEL_KEYS, select_valid_scores
from tamiz.runtime import run_concurrently, materialize, materialize_lookup
from tamiz.settings import DEFAULTS, SearchSettings, Settings
from tamiz.sources.tables import read_table, read_written_csv
from tamiz.sources.workspace import Layer, Workspace

__all__ = [
    "classifier_cv_comparison",
    "confusion_metrics",
    "cost_optimal_threshold",
    "goal_check",
    "referral_worklist",
    "regression_metrics",
    "regression_residuals",
    "regressor_cv_comparison",
    "roc_auc",
    "roc_curve",
    "unified_scores",
]

log = logging.getLogger(__name__)


def _read_distinct_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_valid_scores(read_table(spark, data_dir, "risk_scores")).distinct()


def unified_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each risk model's output to a score in [0, 1] and add a predicted label.

    Uses the first valid value among the probability, the margin (min-max scaled per risk model)
    and the binary verdict.
    """
    outputs = read_table(spark, data_dir, "risk_scores").selectExpr(
        "score_id",
        *RISK_MODEL_KEYS,
        f"IF({HAS_PROBABILITY}, probability, NULL) AS probability",
        f"{numeric.finite('margin')} AS margin",
        "IF(verdict IN (0, 1), verdict, NULL) AS verdict",
    )
    margin_ranges = outputs.groupBy(*RISK_MODEL_KEYS).agg(
        *sql.columns(low="min(margin)", high="max(margin)")
    )
    source_cases = " ".join(
        f"WHEN {name} IS NOT NULL THEN '{name}'"
        for name in ("probability", "margin", "verdict")
    )
    scores = (
        outputs.distinct()
        .join(materialize_lookup(margin_ranges), list(RISK_MODEL_KEYS))
        .selectExpr(
            "score_id",
            *RISK_MODEL_KEYS,
            f"CASE {source_cases} ELSE 'none' END AS source",
            "coalesce(probability, (margin - low) / (high - low + 1e-9), verdict) AS score",
        )
    )
    return scores.selectExpr(
        "*", f"int(score >= {evaluation.DEFAULT_THRESHOLD}) AS predicted"
    )


def confusion_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each risk model's confusion counts, accuracy, precision, recall and F1 at threshold 0.5."""
    metrics = materialize(
        evaluation.compute_confusion_metrics(
            _read_distinct_valid_scores(spark, data_dir), RISK_MODEL_KEYS
        )
    )
    matrix_expr = "array(array(tn, fp), array(fn, tp)) AS confusion_matrix"
    report = metrics.selectExpr(
        *RISK_MODEL_KEYS, *evaluation.RATE_EXPRESSIONS, matrix_expr
    )
    Workspace(spark, out_dir).report_json("risk_model_metrics", report)
    return metrics


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk model's exact ROC AUC, counting tied pairs as 0.5."""
    return evaluation.compute_roc_auc(
        _read_distinct_valid_scores(spark, data_dir), RISK_MODEL_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk model's ROC curve, dropping redundant intermediate points."""
    return evaluation.roc_points(
        _read_distinct_valid_scores(spark, data_dir), RISK_MODEL_KEYS
    )


def cost_optimal_threshold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each risk model's minimum-cost referral threshold, where false negatives cost more than false positives."""
    return evaluation.find_min_cost_threshold(
        _read_distinct_valid_scores(spark, data_dir),
        RISK_MODEL_KEYS,
        settings.screening,
    ).drop("auc")


def goal_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each risk model against the screening goals at its minimum-cost threshold.

    A model passes if it reaches the required recall and precision on enough datasets.
    """
    goals = settings.screening
    metrics = columns.assign(
        evaluation.find_min_cost_threshold(
            _read_distinct_valid_scores(spark, data_dir), RISK_MODEL_KEYS, goals
        ),
        evaluation.RATE_EXPRESSIONS,
    )
    meets_required = f"recall >= {goals.required_recall}D AND precision >= {goals.required_precision}D"
    meets_desired = f"auc >= {goals.desired_auc}D AND f1 >= {goals.desired_f1}D"
    return (
        metrics.select(
            "model", "dataset", "threshold", "recall", "precision", "f1", "auc"
        )
        .selectExpr(
            "*",
            f"{meets_required} AS meets_required",
            f"coalesce({meets_desired}, false) AS meets_desired",
        )
        .selectExpr(
            "*",
            "int(count_if(meets_required) OVER (PARTITION BY model)) AS datasets_met",
        )
        .selectExpr("*", f"datasets_met >= {goals.required_datasets} AS model_passes")
    )


def referral_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank each clinic's undiagnosed patients who score at or above the minimum-cost threshold, highest risk first.

    The output is partitioned by clinic so that each worklist can be delivered separately.
    """
    scores = read_table(spark, data_dir, "risk_scores")
    min_cost_thresholds = evaluation.find_min_cost_threshold(
        select_valid_scores(scores).distinct(), RISK_MODEL_KEYS, settings.screening
    )
    undiagnosed = scores.where(f"{HAS_PROBABILITY} AND outcome IS NULL").dropna(
        subset=["clinic_id", "patient_id"]
    )
    thresholds = materialize_lookup(
        min_cost_thresholds.select(*RISK_MODEL_KEYS, "threshold")
    )
    referred = undiagnosed.join(thresholds, list(RISK_MODEL_KEYS)).where(
        "probability >= threshold"
    )
    top_score_expr = "min(struct(-probability AS calm, score_id, dataset, model, probability, threshold))"
    patients = referred.groupBy("clinic_id", "patient_id").agg(
        *sql.columns(shown=top_score_expr)
    )
    patients = patients.select("clinic_id", "patient_id", "shown.*")
    ranked = (
        SortedGroups.of(patients, ["clinic_id"], ["probability DESC", "patient_id"])
        .running(priority="1")
        .rows
    )
    with_clinics = ranked.join(
        read_table(spark, data_dir, "clinics"), "clinic_id", "left"
    )
    output_columns = [
        "clinic_id",
        "patient_id",
        "clinic_name",
        "priority",
        "score_id",
        *RISK_MODEL_KEYS,
        "probability",
        "threshold",
    ]
    worklist = materialize(with_clinics.select(*output_columns))
    # Range partitioning on (clinic, priority) writes few files per clinic but still splits large clinics across tasks.
    n_partitions = max(
        spark.sparkContext.defaultParallelism, worklist.rdd.getNumPartitions()
    )
    sort_keys = ["clinic_id", "priority"]
    sorted_worklist = worklist.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    path = Workspace(spark, out_dir).path(
        Layer.MODEL_OUTPUT, "referral_worklist.parquet"
    )
    sorted_worklist.write.parquet(path, mode="overwrite", partitionBy="clinic_id")
    return worklist


def _read_finite_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    estimates = read_table(spark, data_dir, "imc_estimates").select(
        "estimate_id", "model", "y_true", "y_pred"
    )
    return estimates.where(
        f"{numeric.is_finite('y_true')} AND {numeric.is_finite('y_pred')}"
    ).distinct()


def regression_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute MAE, MSE, RMSE and R2 for each method of estimating the body mass index."""
    metrics = materialize(
        evaluation.compute_regression_metrics(
            _read_finite_estimates(spark, data_dir), ["model"]
        )
    )
    Workspace(spark, out_dir).report_json("estimate_metrics", metrics)
    return metrics


def regression_residuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export true values, estimates and residuals as CSV for diagnostic plots, then read back and return the export."""
    residuals = _read_finite_estimates(spark, data_dir).selectExpr(
        "*", "y_true - y_pred AS residual"
    )
    path = Workspace(spark, out_dir).report_csv("estimate_residuals", residuals)
    return read_written_csv(spark, path, residuals.schema).fillna({"model": ""})


def _compare_logged_models(
    workspace: Workspace,
    data_dir: str,
    task: str,
    metrics: Sequence[str],
    search: SearchSettings,
) -> DataFrame:
    spark = workspace.spark
    fold_results = read_table(spark, data_dir, "cv_folds").where(f"task = '{task}'")
    ranked_models = materialize(
        comparison.compare_models(
            fold_results, metrics, list(search.grids), search.folds
        )
    )
    searches_without_winner = ranked_models.where(
        "model_rank = 1 AND NOT is_best"
    ).select("search_id")
    *_, n_without_winner = run_concurrently(
        spark,
        lambda: workspace.report_csv(f"{task}_search_comparison", ranked_models),
        lambda: workspace.report_csv(
            f"{task}_searches_without_winner", searches_without_winner
        ),
        searches_without_winner.count,
    )
    if n_without_winner:
        log.warning("%d %s searches have no winner", n_without_winner, task)
    return ranked_models


def classifier_cv_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select each classifier's best hyperparameters and each search's best model by AUC from logged fold results."""
    metrics = comparison.CLASSIFICATION_METRICS
    return _compare_logged_models(
        Workspace(spark, out_dir),
        data_dir,
        "classification",
        metrics,
        settings.classification,
    )


def regressor_cv_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select each regressor's best hyperparameters and each search's best model by R2 from logged fold results."""
    metrics = comparison.REGRESSION_METRICS
    return _compare_logged_models(
        Workspace(spark, out_dir), data_dir, "regression", metrics, settings.regression
    )
