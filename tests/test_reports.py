"""Tests for reports with no SQL reference query, and for evaluation metrics on handcrafted rows."""

import pandas as pd
import pytest
from pytest import approx

from tamiz.operators import evaluation
from tamiz.plans import scoring
from tamiz.runtime import create_local_dataframe
from tamiz.settings import ScreeningSettings
from tests.support import load


def test_referral_worklist_is_partitioned_by_clinic(spark, tiny_dir, tmp_path):
    worklists = scoring.referral_worklist(spark, tiny_dir, tmp_path).toPandas()
    clinic = worklists.clinic_id.mode()[0]
    partition = pd.read_parquet(
        tmp_path / f"model_output/referral_worklist.parquet/clinic_id={clinic}"
    )
    assert partition.priority.tolist() == list(
        range(1, (worklists.clinic_id == clinic).sum() + 1)
    )


def _create_scores_dataframe(spark, *rows):
    return create_local_dataframe(spark, rows, "label int, score double")


def test_auc_is_half_for_ties_and_null_for_single_class(spark):
    assert (
        evaluation.compute_classification_metrics(
            _create_scores_dataframe(spark, (1, 0.5), (0, 0.5))
        )
        .first()
        .auc
        == 0.5
    )
    metrics = evaluation.compute_classification_metrics(
        _create_scores_dataframe(spark, (0, 0.1), (0, 0.2))
    ).first()
    assert (
        metrics.auc,
        metrics.accuracy,
        metrics.precision,
        metrics.recall,
        metrics.f1,
    ) == (None, 1, 0, 0, 0)


def test_min_cost_threshold_prefers_false_positive_to_false_negative(spark):
    scores = _create_scores_dataframe(spark, (1, 0.9), (0, 0.8), (1, 0.4), (0, 0.1))
    actual = evaluation.find_min_cost_threshold(scores, [], ScreeningSettings()).first()
    assert (actual.threshold, actual.cost, actual.cost_at_half, actual.auc) == (
        0.4,
        2,
        12,
        0.75,
    )


def test_regression_metrics(spark):
    estimates = create_local_dataframe(
        spark, [(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "y_true double, y_pred double"
    )
    assert tuple(evaluation.compute_regression_metrics(estimates).first()) == approx(
        (3, 1 / 3, 1 / 3, 3**-0.5, 0.5, 1, 4)
    )
