"""Check metrics and written reports for logged scores, estimates and hyperparameter searches against pandas."""

import numpy as np
import pandas as pd
import pytest

from tamiz.plans import scoring
from tests.support import (
    area_under_curve,
    assert_close,
    to_indexed_pandas,
    load,
    read_report,
)

MODEL_KEYS = ["dataset", "model"]


def _metrics_at_threshold(scores: pd.DataFrame, threshold: float) -> dict:
    tn, fp, fn, tp = np.bincount(
        2 * scores.outcome.astype(int) + (scores.probability >= threshold), minlength=4
    )
    rates = {
        "precision": tp / max(tp + fp, 1),
        "recall": tp / max(tp + fn, 1),
        "f1": 2 * tp / max(2 * tp + fp + fn, 1),
    }
    return {
        "threshold": threshold,
        "tn": tn,
        "fp": fp,
        "fn": fn,
        "tp": tp,
        "cost": 10 * fn + 2 * fp,
    } | rates


def test_unified_scores_normalizes_all_score_types(spark, tiny_dir):
    rows = load(tiny_dir, "risk_scores")
    low, high = (
        rows.groupby(MODEL_KEYS).margin.transform(agg) for agg in ("min", "max")
    )
    score = rows.probability.where(rows.probability.between(0, 1)).fillna(
        (rows.margin - low) / (high - low + 1e-9)
    )
    score = score.fillna(rows.verdict.where(rows.verdict.isin([0, 1])))
    expected = pd.DataFrame(
        {"score": score, "predicted": (score >= 0.5).astype(float).where(score.notna())}
    )
    assert_close(to_indexed_pandas(scoring.unified_scores(spark, tiny_dir)), expected)


def test_confusion_metrics_optimal_thresholds_and_goals_match_pandas(
    spark, tiny_dir, tmp_path
):
    groups = (
        load(tiny_dir, "risk_scores")
        .query("0 <= probability <= 1 and outcome in (0, 1)")
        .groupby(MODEL_KEYS)
    )
    baseline = pd.DataFrame(
        {key: _metrics_at_threshold(group, 0.5) for key, group in groups}
    ).T
    actual = to_indexed_pandas(
        scoring.confusion_metrics(spark, tiny_dir, tmp_path), *MODEL_KEYS
    )
    assert_close(actual, baseline.drop(columns=["threshold", "cost"]))
    report = (
        read_report(tmp_path / "reporting/risk_model_metrics.json")
        .set_index(MODEL_KEYS)
        .sort_index()
    )
    assert (
        report.confusion_matrix.tolist()
        == baseline[["tn", "fp", "fn", "tp"]].to_numpy().reshape(-1, 2, 2).tolist()
    )

    def find_min_cost_metrics(group: pd.DataFrame) -> dict:
        return min(
            (
                _metrics_at_threshold(group, threshold)
                for threshold in sorted(group.probability)
            ),
            key=lambda metrics: metrics["cost"],
        )

    best = pd.DataFrame({key: find_min_cost_metrics(group) for key, group in groups}).T
    expected = best.drop(columns=["precision", "recall", "f1"]).assign(
        cost_at_half=baseline.cost
    )
    assert_close(
        to_indexed_pandas(scoring.cost_optimal_threshold(spark, tiny_dir), *MODEL_KEYS),
        expected,
    )

    auc = pd.Series(
        {
            key: area_under_curve(group.outcome, group.probability)
            for key, group in groups
            if group.outcome.nunique() > 1
        }
    )
    goals = best[["threshold", "recall", "precision", "f1"]].assign(auc=auc)
    goals = goals.eval(
        "meets_required = recall >= 0.85 and precision >= 0.5\nmeets_desired = auc >= 0.8 and f1 >= 0.6"
    )
    goals["model_passes"] = goals.meets_required.groupby(level=1).transform("sum") >= 2
    assert_close(
        to_indexed_pandas(scoring.goal_check(spark, tiny_dir), *MODEL_KEYS), goals
    )


def test_regression_metrics_and_residuals_match_pandas(spark, tiny_dir, tmp_path):
    rows = (
        load(tiny_dir, "imc_estimates")
        .drop(columns="clinic_id")
        .dropna()
        .eval("residual = y_true - y_pred")
    )
    assert_close(
        to_indexed_pandas(scoring.regression_residuals(spark, tiny_dir, tmp_path)), rows
    )
    assert_close(
        read_report(tmp_path / "reporting/estimate_residuals.csv").set_index(
            "estimate_id"
        ),
        rows,
    )

    groups = rows.assign(mae=rows.residual.abs(), mse=rows.residual**2).groupby("model")
    expected = groups[["mae", "mse"]].mean().assign(n=groups.size())
    expected["r2"] = (1 - expected.mse / groups.y_true.var(ddof=0)).where(
        groups.y_true.nunique() > 1, 0
    )
    assert_close(
        to_indexed_pandas(scoring.regression_metrics(spark, tiny_dir, tmp_path)),
        expected,
    )
    assert_close(
        read_report(tmp_path / "reporting/estimate_metrics.json").set_index("model"),
        expected,
    )


@pytest.mark.parametrize(
    ("job", "task", "metric", "order"),
    [
        (
            scoring.classifier_cv_comparison,
            "classification",
            "auc",
            ["logreg", "rf", "gb", "svc", "knn"],
        ),
        (
            scoring.regressor_cv_comparison,
            "regression",
            "r2",
            ["linreg", "rf", "gb", "knn", "svr"],
        ),
    ],
)
def test_cv_comparison_ranks_models_by_best_setting_with_all_folds(
    spark, data_dir, tmp_path, job, task, metric, order
):
    cv_folds = load(data_dir, "cv_folds").query("task == @task")
    mean_col = f"{metric}_mean"
    means = (
        cv_folds.groupby(["search_id", "model", "setting"])[f"cv_{metric}"]
        .sum(min_count=5)
        .div(5)
        .reset_index(name=mean_col)
    )
    means = means.assign(
        shortfall=-means[mean_col].round(9), listed=means.model.map(order.index)
    )
    best = means.sort_values(["shortfall", "listed", "setting"]).drop_duplicates(
        ["search_id", "model"]
    )
    best = best.assign(
        best_setting=best.setting, model_rank=best.groupby("search_id").cumcount() + 1
    )
    best = best.assign(
        is_best=(best.model_rank == 1) & best[mean_col].notna()
    ).set_index(["search_id", "model"])

    expected = best[["best_setting", mean_col, "model_rank", "is_best"]]
    assert_close(
        to_indexed_pandas(job(spark, data_dir, tmp_path), "search_id", "model"),
        expected,
    )
    assert_close(
        read_report(tmp_path / f"reporting/{task}_search_comparison.csv").set_index(
            ["search_id", "model"]
        ),
        expected,
    )
    has_winner = best.is_best.groupby("search_id").any()
    assert set(
        read_report(
            tmp_path / f"reporting/{task}_searches_without_winner.csv"
        ).search_id
    ) == set(has_winner.index[~has_winner])
