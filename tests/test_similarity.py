"""Tests for patient similarity search and anomaly scores."""

import numpy as np
import pytest
from pytest import approx

from tamiz.operators import spatial
from tamiz.plans import similarity
from tamiz.unsupervised import anomalies
from tests import brute_force
from tests.support import (
    write_modified_tables,
    to_indexed_pandas,
    read_patients,
    create_points_dataframe,
)


def _top_knn_outliers(x) -> np.ndarray:
    """Return a mask of the top 1% of points by distance to their 10th nearest neighbour."""
    k_distance = brute_force.nearest_neighbours_excluding_self(x, 10)[1][:, -1]
    return k_distance >= np.quantile(k_distance, 0.99)


def test_approximate_neighbours_have_high_recall(spark, any_dir, monkeypatch):
    monkeypatch.setattr(spatial, "MOST_PER_CELL", 100)
    x = read_patients(any_dir)
    actual = to_indexed_pandas(
        similarity.approx_neighbours(spark, any_dir), "patient_id", "neighbour_rank"
    )
    neighbour_ids = actual.neighbour_id.unstack().to_numpy()
    distances = actual.distance.unstack().to_numpy()
    assert neighbour_ids.shape == (len(x), 11) and all(
        len({patient_id, *row}) == 12 for patient_id, row in zip(x.index, neighbour_ids)
    )
    deltas = x.loc[neighbour_ids.ravel()].to_numpy() - x.to_numpy().repeat(11, axis=0)
    assert distances.ravel() == approx(np.linalg.norm(deltas, axis=1), abs=1e-9)
    assert (np.diff(distances) >= 0).all()
    assert (
        distances
        <= brute_force.nearest_neighbours_excluding_self(x, 11)[1][:, -1:] + 1e-9
    ).mean() >= 0.93


def test_local_outlier_factors_match_brute_force(spark, any_dir):
    actual = to_indexed_pandas(similarity.local_outlier_factor(spark, any_dir))
    k_distance, lof = brute_force.outlier_factors(read_patients(any_dir), 20)
    assert actual.k_distance.to_numpy() == approx(k_distance, abs=1e-9)
    assert actual.lof.to_numpy() == approx(lof)


def test_local_outlier_factor_partitions_scale_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(anomalies, "MOST_PAIRS_PER_TASK", 100)
    x = np.random.default_rng(1).normal(size=(400, 3))
    factors = anomalies.local_outlier_factors(create_points_dataframe(spark, x), 5)
    assert factors.rdd.getNumPartitions() == 20
    assert to_indexed_pandas(factors).lof.to_numpy() == approx(
        brute_force.outlier_factors(x, 5)[1]
    )


def test_isolation_forest_gives_knn_outliers_high_scores(spark, data_dir):
    x = read_patients(data_dir)
    actual = to_indexed_pandas(similarity.isolation_forest_scores(spark, data_dir))
    score = actual.anomaly_score
    assert score.between(0, 1, inclusive="right").all() and score.median() < 0.5
    assert actual.is_anomaly.equals(score > 0.5)
    assert (score[_top_knn_outliers(x)] >= score.quantile(0.9)).mean() >= 0.9
    assert x.assign(score=score).groupby(list(x.columns)).score.nunique().max() == 1


def test_one_class_svm_flags_expected_fraction_and_knn_outliers(spark, data_dir):
    actual = to_indexed_pandas(similarity.one_class_svm_scores(spark, data_dir))
    assert actual.is_anomaly.mean() == approx(0.05, abs=0.002)
    assert actual.is_anomaly[_top_knn_outliers(read_patients(data_dir))].mean() >= 0.9


@pytest.mark.parametrize("n_patients", [0, 1, 2])
@pytest.mark.parametrize("name", similarity.__all__)
def test_jobs_handle_empty_and_tiny_tables(spark, tiny_dir, tmp_path, name, n_patients):
    input_dir = write_modified_tables(
        tiny_dir,
        tmp_path,
        model_input_table=lambda table: table.drop_null().slice(0, n_patients),
    )
    actual = getattr(similarity, name)(spark, input_dir).toPandas()
    lacks_neighbours = n_patients == 1 and name in (
        "approx_neighbours",
        "local_outlier_factor",
    )
    assert len(actual) == (
        0 if lacks_neighbours else n_patients
    ) and actual.notna().all(axis=None)
