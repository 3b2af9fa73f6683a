"""Tests for the cost of growing a deep forest: records shuffled and rows aggregated into histograms."""

from dataclasses import replace

import numpy as np
import pytest

from tamiz.learning import bagging, forest, subtrees
from tamiz.learning.design import Task, fit_folds, held_out_rows, training_design
from tamiz.learning.trees import Binning, Buckets
from tamiz.operators import cells
from tests.support import to_indexed_pandas


def test_rows_are_shuffled_to_cells_in_batches_without_changing_predictions(
    spark, monkeypatch
):
    features = "sin(id) AS a", "cos(3 * id) AS b", "sin(id) + cos(7 * id) AS label"
    df = spark.range(3000).selectExpr("id", *features, "int(id % 2) AS held_out_in")
    folds = fit_folds(df, 2)
    settings = [
        {"trees": 4, "depth": None},
        {"trees": 3, "depth": 2},
        {"trees": 2, "depth": 12, "min_rows": 9},
    ]
    with training_design(df, folds, Task.REGRESSION, 1) as design:
        expected = to_indexed_pandas(
            forest.fit_forest(design, settings).predict(held_out_rows(df, folds)), "id"
        )
        monkeypatch.setattr(forest, "CELL_ROWS", 300)
        monkeypatch.setattr(cells, "VISITORS_PER_TASK", 400)
        model = forest.fit_forest(design, settings)
        assert (
            model.waves[0].route(model.training, drawn_only=True).count() <= 2 * 4 * 3
        )
        result = to_indexed_pandas(model.predict(held_out_rows(df, folds)), "id")
        assert model.predict(held_out_rows(df, folds).where("id < 0")).isEmpty()
    assert np.array_equal(
        np.vstack(result.predictions), np.vstack(expected.predictions)
    )


@pytest.mark.parametrize("n_categories", [[], [3, 70]])
def test_classifier_builds_histograms_only_for_candidate_features(
    monkeypatch, n_categories
):
    rng = np.random.default_rng(5)
    numeric = rng.integers(6, size=(1500, 16)).astype(float)
    x = np.hstack(
        [
            numeric,
            *(np.eye(n + 1)[rng.integers(n + 1, size=1500), 1:] for n in n_categories),
        ]
    )
    x[:100] = x[100:200]
    binning = Binning.of([Buckets.of(values, 3) for values in numeric.T], n_categories)
    labels = rng.random(1500) < x[:, 0] / 6
    values_scanned = []
    original_histograms = bagging._tallies

    def spy_histograms(columns, n_bins, node_ids, *args):
        values_scanned[-1] += len(n_bins) * len(node_ids)
        return original_histograms(columns, n_bins, node_ids, *args)

    def make_all_columns_splitter(self, binned):
        return lambda nodes, sample: self.split(nodes, self.tallies(binned, *sample))

    def grow_trees() -> np.ndarray:
        values_scanned.append(0)
        bagger = bagging.Bagging(binning, 1, 0, 1, 1, 1.3)
        return subtrees.grow(
            bagger,
            np.arange(3),
            np.array([7, 8, 9]),
            30,
            np.arange(1500),
            binning(x),
            1.0 * labels,
        )

    monkeypatch.setattr(bagging, "_tallies", spy_histograms)
    result = grow_trees()
    monkeypatch.setattr(bagging.Bagging, "splitter", make_all_columns_splitter)
    assert (
        np.array_equal(result, grow_trees())
        and values_scanned[0] < 0.6 * values_scanned[1]
    )


@pytest.mark.parametrize("n_numbers", [0, 2])
def test_one_hot_features_of_a_column_share_one_histogram(monkeypatch, n_numbers):
    rng = np.random.default_rng(6)
    x = np.hstack(
        [
            rng.normal(size=(2000, n_numbers)),
            np.eye(61)[rng.integers(61, size=2000), 1:],
        ]
    )
    binning = Binning.of([Buckets.of(values, 0) for values in x.T[:n_numbers]], [60])
    bagger = bagging.Bagging(binning, 1, 0, 1, 1, 1.3)
    values_scanned = []
    original_histograms = bagging._tallies
    row_ids = np.arange(2000)
    labels = rng.integers(2, size=2000)
    sample = bagging.BootstrapSample(
        row_ids, row_ids // 100, np.ones(2000, int), labels
    )
    nodes = bagger.roots(
        np.arange(20), np.full(20, 100), labels.reshape(20, 100).sum(axis=1)
    )
    expected_splits, expected_children = bagger.split(
        nodes, bagger.tallies(binning(x), *sample)
    )

    def spy_histograms(columns, n_bins, node_ids, *args):
        values_scanned.append(len(n_bins) * len(node_ids))
        return original_histograms(columns, n_bins, node_ids, *args)

    monkeypatch.setattr(bagging, "_tallies", spy_histograms)
    splits, children = bagger.splitter(binning(x))(nodes, sample)
    assert np.array_equal(splits, expected_splits) and np.array_equal(
        children, expected_children
    )
    assert sum(values_scanned) <= (n_numbers + 1) * 2000


@pytest.mark.parametrize("n_rows", [100, 100_000])
def test_histograms_are_exact_for_max_label_value(n_rows):
    bins = (np.arange(n_rows) % 2).astype(np.uint8)
    label = 2**28 - 1
    (histogram,) = bagging._tallies(
        [bins], [2], np.zeros(n_rows, int), np.full(n_rows, 15), np.full(n_rows, label)
    )
    assert histogram.rows.tolist() == [15 * n_rows // 2, 15 * n_rows]
    assert np.array_equal(histogram.labels, label * histogram.rows)


def test_tree_batch_reads_cached_rows_with_at_most_one_task_per_core(
    spark, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    original_route = forest.Wave.route

    def spy_route(self, blocks, **kwargs):
        partition_counts.append(blocks.rdd.getNumPartitions())
        return original_route(self, blocks, **kwargs)

    monkeypatch.setattr(forest.Wave, "route", spy_route)
    features = "sin(id) AS a", "cos(id) AS label", "int(id % 2) AS held_out_in"
    df = spark.range(0, 600, 1, cores).selectExpr("id", *features)
    folds = fit_folds(df, 2)
    with training_design(df, folds, Task.REGRESSION, 1) as design:
        fail_on_read_df = design.rows.where(
            "assert_true(id < 0, 'The vectors are built again.') IS NULL"
        )
        model = forest.fit_forest(
            replace(design, rows=fail_on_read_df), [{"trees": 2, "depth": None}]
        )
        assert (
            len(to_indexed_pandas(model.predict(held_out_rows(df, folds)), "id")) == 600
        )
    assert len(partition_counts) == 2 and max(partition_counts) <= cores
