"""Tests for the memory and compute cost of growing a random forest's top levels."""

import numpy as np

from tamiz.learning import crowns, forest, subtrees
from tamiz.learning.bagging import Bagging
from tamiz.learning.design import Task
from tamiz.learning.model import fit_model
from tamiz.learning.trees import Binning, Buckets
from tests.support import to_indexed_pandas


def test_wide_level_uses_bounded_histogram_passes_without_changing_predictions(
    spark, monkeypatch
):
    df = spark.range(2000).selectExpr(
        "id", "sin(id) AS a", "cos(3 * id) AS b", "sin(id) * cos(3 * id) AS label"
    )

    def fit_and_predict():
        return to_indexed_pandas(
            fit_model(
                df, Task.REGRESSION, "rf", [{"trees": 6, "depth": 4}], seed=1
            ).predict(df)
        )

    def spy_split(blocks, growing, node_slices):
        entries_per_pass.append(
            (node_slices[0].stop - node_slices[0].start)
            * sum(growing[0].bagging.binning.n_grades)
        )
        return original_split(blocks, growing, node_slices)

    expected = fit_and_predict()
    entries_per_pass = []
    original_split = crowns._split_some
    monkeypatch.setattr(forest, "CELL_ROWS", 500)
    monkeypatch.setattr(crowns, "PASS_ENTRIES", 8000)
    monkeypatch.setattr(crowns, "_split_some", spy_split)
    assert fit_and_predict().equals(expected)
    assert len(entries_per_pass) > 4 and max(entries_per_pass) < 8000 + 8 * 2 * 255


def test_rows_are_routed_only_to_target_leaves():
    rng = np.random.default_rng(3)
    ids = np.arange(900)
    x = rng.normal(size=(900, 2))
    binning = Binning.of([Buckets.of(values, 0) for values in x.T], [])
    bagging = Bagging(binning, 1, -9, 9, 2**28 - 1, None)
    binned = binning(x)
    tree_ids = np.array([0])
    nodes = subtrees.grow(
        bagging, tree_ids, tree_ids + 7, 4, ids, binned, x.sum(axis=1)
    )
    top_trees = crowns.Crowns(
        tree_ids, 4, nodes.view(np.int32), np.empty((0, 5), np.int64)
    )
    leaf_ids = top_trees.leaves(0, bagging, binned)
    target_leaves = np.unique(leaf_ids)[[0, -1]]
    result = dict(
        top_trees.rows_by_leaf(
            0, bagging, binned, ids, top_trees.leading_to(target_leaves)
        )
    )
    assert (
        sorted(result) == target_leaves.tolist()
        and top_trees.leading_to(target_leaves).sum() <= 1 + 2 * 4
    )
    assert all(
        np.array_equal(row_ids, ids[leaf_ids == leaf])
        for leaf, row_ids in result.items()
    )


def test_bootstrap_counts_are_independent_of_batch_size():
    bagging = Bagging(Binning([], []), 1, 0, 1, 1, None)
    ids = np.arange(100_000)
    assert np.array_equal(bagging.draws(5, ids)[::97], bagging.draws(5, ids[::97]))
