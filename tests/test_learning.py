"""Tests for the learners on synthetic data, including partitioning used by default only for large tables."""

from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tamiz.learning import boosting, design, forest, subtrees
from tamiz.learning.design import (
    Task,
    fit_folds,
    held_out_rows,
    training_design,
    vectorize,
)
from tamiz.learning.model import fit_model
from tamiz.learning.trees import NO_SPLIT, Binning, Buckets
from tamiz.operators.blocks import Blocks
from tamiz.runtime import materialize, create_local_dataframe
from tests.brute_force import within_cluster_sum_of_squares
from tests.support import area_under_curve, to_indexed_pandas, r_squared


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data with a nonlinear signal. A third of the rows have identical features."""
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame(rng.uniform(-2, 2, (4500, 3)), columns=["a", "b", "noise"])
    pdf["kind"] = rng.choice(["p", "q"], len(pdf))
    pdf.iloc[::3] = pdf.iloc[0]
    pdf["label"] = (
        pdf.a**2 + np.sin(2 * pdf.b) + (pdf.kind == "p") + rng.normal(0, 0.1, len(pdf))
    )
    return materialize(spark.createDataFrame(pdf.reset_index(names="id")))


def _predict_holdout(
    df, task: Task, family: str, setting: dict, model_dir
) -> pd.DataFrame:
    model = fit_model(df.where("id >= 900"), task, family, [setting], seed=1).save(
        df.sparkSession, model_dir
    )
    return to_indexed_pandas(model.predict(df.where("id < 900"), keep=["label"]))


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(design, "MOST_PER_TASK", 700)
    monkeypatch.setattr(forest, "CELL_ROWS", 500)


@pytest.mark.parametrize(
    ("family", "setting"),
    [
        ("rf", {"trees": 20, "depth": 8}),
        ("rf", {"trees": 30, "depth": None}),
        ("gb", {"trees": 120, "depth": 3, "rate": 0.1}),
        ("svr", {"C": 5.0, "epsilon": 0.1, "kernel": "rbf"}),
        ("knn", {"k": 5, "weights": "distance"}),
    ],
)
def test_regressors_learn_nonlinear_signal(
    planted, small_tasks, tmp_path, family, setting
):
    result = _predict_holdout(planted, Task.REGRESSION, family, setting, tmp_path)
    assert r_squared(result.label, result.prediction) >= 0.93
    assert np.ptp(result.prediction.iloc[::3]) < 1e-9


@pytest.mark.parametrize(
    ("family", "setting"),
    [
        ("rf", {"trees": 20, "depth": 8}),
        ("rf", {"trees": 30, "depth": 16}),
        ("gb", {"trees": 120, "depth": 3, "rate": 0.1}),
        ("svc", {"C": 5.0, "kernel": "rbf"}),
    ],
)
def test_classifiers_learn_nonlinear_decision_boundary(
    planted, small_tasks, tmp_path, family, setting
):
    df = planted.withColumn("label", (planted.label > 2).cast("int"))
    result = _predict_holdout(df, Task.CLASSIFICATION, family, setting, tmp_path)
    assert (
        result.prediction.between(0, 1).all()
        and area_under_curve(result.label, result.prediction) >= 0.98
    )


def test_fold_preprocessor_is_fitted_without_held_out_rows(spark):
    rows = [
        (1, 0, 0, 1.0, "a"),
        (2, 1, 0, 3.0, "b"),
        (3, 1, 0, None, "b"),
        (4, 0, 1, 100.0, "c"),
        (5, 1, 1, None, " "),
    ]
    df = create_local_dataframe(
        spark, rows, "id bigint, label int, held_out_in int, size double, kind string"
    )
    preprocessor = fit_folds(df, 2)[1].preprocessor
    assert preprocessor.numbers == {"size": approx((2, 2, (2 / 3) ** 0.5))}
    assert preprocessor.categories == {"kind": ("b", ["a", "b"])}
    vectors = to_indexed_pandas(vectorize(df, preprocessor), "id").x
    assert vectors[4].tolist() == approx([98 / (2 / 3) ** 0.5, 0, 0]) and vectors[
        5
    ].tolist() == [0, 0, 1]


@pytest.mark.parametrize(
    ("family", "setting"), [("logreg", {"C": 1.0}), ("ridge", {"alpah": 1.0})]
)
def test_rejects_unknown_model_families_and_hyperparameters(planted, family, setting):
    with pytest.raises(ValueError, match="Unknown"):
        fit_model(planted, Task.REGRESSION, family, [setting], seed=1)


@pytest.mark.parametrize(
    ("family", "setting"),
    [("rf", {"trees": 5, "depth": 3}), ("gb", {"trees": 60, "depth": 2, "rate": 0.1})],
)
def test_predictions_are_unchanged_without_block_caching(
    planted, small_tasks, tmp_path, monkeypatch, family, setting
):
    monkeypatch.setattr(boosting, "ONE_TASK_ROWS", 500)
    expected = _predict_holdout(planted, Task.REGRESSION, family, setting, tmp_path)
    monkeypatch.setattr(Blocks, "__enter__", lambda blocks: blocks)
    assert _predict_holdout(planted, Task.REGRESSION, family, setting, tmp_path).equals(
        expected
    )


def test_boosted_leaf_values_are_scaled_mean_residuals_over_all_rows(
    planted, small_tasks
):
    model = fit_model(
        planted, Task.REGRESSION, "gb", [{"trees": 40, "depth": 2, "rate": 0.3}], seed=1
    )
    pdf, ((ensemble,),) = (
        to_indexed_pandas(vectorize(planted, model.preprocessor), "id"),
        model.fit.ensembles,
    )
    binned = ensemble.binning(np.vstack(pdf.x))
    residual = pdf.label - pdf.label.mean()
    for tree, values in zip(ensemble.splits, ensemble.values):
        leaf_ids = boosting.find_leaf_indices(ensemble.binning, tree, binned)
        assert values[leaf_ids] == approx(
            0.3 * residual.groupby(leaf_ids).transform("mean").to_numpy(), abs=1e-6
        )
        residual -= values[leaf_ids]


def _best_split_error(
    binning: Binning, binned: np.ndarray, labels: np.ndarray
) -> float:
    """Return the minimum sum of squared errors over all threshold and categorical splits."""
    best_gain = 0.0
    for column, bins in enumerate(binned):
        sums = pd.Series(labels - labels.mean()).groupby(bins).agg(["size", "sum"])
        n, total = (sums.cumsum() if column < len(binning.edges) else sums).to_numpy().T
        best_gain = max(
            [best_gain, *(total**2 / n + total**2 / np.maximum(len(labels) - n, 1))]
        )
    return ((labels - labels.mean()) ** 2).sum() - best_gain


def test_split_is_optimal_over_all_thresholds_and_categories():
    rng = np.random.default_rng(4)
    x = np.column_stack(
        [rng.integers(20, size=(600, 2)), np.eye(3)[rng.integers(3, size=600)]]
    )
    labels = rng.integers(1000, size=600)
    node_ids = rng.integers(25, size=600)
    binning = Binning.of([Buckets.of(values, 10) for values in x.T[:2]], [3])
    bagging = forest.Bagging(binning, 1, 0, 1000, 1000, None)
    row_ids = np.arange(600)
    nodes = bagging.roots(
        np.arange(25), np.bincount(node_ids), np.bincount(node_ids, labels).astype(int)
    )
    splits, _ = bagging.split(
        nodes, bagging.tallies(binning(x), row_ids, node_ids, np.ones(600, int), labels)
    )
    goes_right = binning.goes_right(splits[node_ids], binning(x), row_ids)
    for mask in (node_ids == node_id for node_id in range(25)):
        errors = [
            within_cluster_sum_of_squares(labels[mask, None], values > threshold)
            for values in x[mask].T
            for threshold in values
        ]
        assert within_cluster_sum_of_squares(
            labels[mask, None], goes_right[mask]
        ) == approx(min(errors))


def test_boosted_splits_are_optimal_across_all_blocks(
    planted, small_tasks, monkeypatch
):
    monkeypatch.setattr(boosting, "ONE_TASK_ROWS", 500)
    model = fit_model(
        planted, Task.REGRESSION, "gb", [{"trees": 6, "depth": 3, "rate": 0.5}], seed=1
    )
    pdf, ((ensemble,),) = (
        to_indexed_pandas(vectorize(planted, model.preprocessor), "id"),
        model.fit.ensembles,
    )
    binning = ensemble.binning
    binned = ensemble.binning(np.vstack(pdf.x))
    for tree_index, tree in enumerate(ensemble.splits):
        residual = pdf.label.to_numpy() - ensemble.predict(binned, tree_index)
        for level in range(3):
            child_ids = boosting.find_leaf_indices(
                binning, tree[: 2 ** (level + 1) - 1], binned
            )
            for mask in (child_ids // 2 == node for node in np.unique(child_ids // 2)):
                min_error = _best_split_error(binning, binned[:, mask], residual[mask])
                assert within_cluster_sum_of_squares(
                    residual[mask, None], child_ids[mask]
                ) == approx(min_error)


@pytest.mark.parametrize("task", Task)
@pytest.mark.parametrize(
    ("family", "setting"),
    [
        ("gb", {"trees": 9, "depth": 2, "rate": 0.3}),
        ("rf", {"trees": 6, "depth": 6}),
        ("rf", {"trees": 6, "depth": None, "min_rows": 5}),
    ],
)
def test_tree_predictions_are_independent_of_partitioning(
    planted, tmp_path, monkeypatch, task, family, setting
):
    df = (
        planted.withColumn("label", (planted.label > 2).cast("int"))
        if task is Task.CLASSIFICATION
        else planted
    )
    expected = _predict_holdout(df, task, family, setting, tmp_path)
    monkeypatch.setattr(design, "MOST_PER_TASK", 1300)
    monkeypatch.setattr(forest, "CELL_ROWS", 900)
    monkeypatch.setattr(forest, "WAVE_CELLS", 4)
    monkeypatch.setattr(boosting, "ONE_TASK_ROWS", 900)
    monkeypatch.setattr(boosting, "_PASSES_PER_CACHE", 7)
    assert _predict_holdout(df, task, family, setting, tmp_path).equals(expected)


def test_grid_search_forest_matches_refit_and_has_distinct_trees(planted, monkeypatch):
    monkeypatch.setattr(forest, "CELL_ROWS", 1500)
    df = planted.selectExpr("*", "int(id % 2) AS held_out_in")
    folds = fit_folds(df, 2)
    settings = [{"trees": 30, "depth": 8}, {"trees": 30, "depth": None}]
    with training_design(df, folds, Task.REGRESSION, 1) as cv_design:
        cv_model = forest.fit_forest(cv_design, settings)
        result = to_indexed_pandas(
            cv_model.predict(held_out_rows(df, folds)).where("fold = 0"), "id"
        )
    refitted = fit_model(
        df.where("id % 2 = 1"), Task.REGRESSION, "rf", settings[:1], seed=1
    )
    assert to_indexed_pandas(
        refitted.predict(df.where("id % 2 = 0"))
    ).prediction.tolist() == [p[0] for p in result.predictions]

    (bagging,), (top_trees,) = (
        refitted.fit.waves[0].baggings,
        refitted.fit.waves[0].crowns,
    )
    binned = bagging.binning(
        np.vstack(to_indexed_pandas(vectorize(planted, refitted.preprocessor), "id").x)
    )
    leaf_assignments = {
        pd.factorize(top_trees.leaves(root, bagging, binned))[0].tobytes()
        for root in range(30)
    }
    assert len(leaf_assignments) == 30


def test_splits_are_optimal_for_small_nodes():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 3))
    labels = rng.random(400)
    ids = np.arange(400)
    binning = Binning.of([Buckets.of(values, 0) for values in x.T], [])
    bagging = forest.Bagging(binning, 1, 0, 1, 2**28 - 1, None)
    binned = binning(x)
    nodes = subtrees.grow(
        bagging, np.array([0]), np.array([7]), 30, ids, binned, labels
    )
    sample = ids.repeat(bagging.draws(0, ids))
    binned = binned[:, sample].copy()
    labels = labels[sample]
    for (parent_ids,), (child_ids,) in pairwise(
        islice(subtrees.traverse_levels(nodes, np.array([0]), binning, binned), 9)
    ):
        for mask in (
            parent_ids == node
            for node in np.unique(parent_ids)
            if nodes["split"][node] != NO_SPLIT
        ):
            min_error = _best_split_error(binning, binned[:, mask], labels[mask])
            assert within_cluster_sum_of_squares(
                labels[mask, None], child_ids[mask]
            ) == approx(min_error, abs=1e-6)


def test_rare_value_gets_its_own_bin(spark):
    df = spark.range(40_000).selectExpr(
        "id", "double(id = 7) AS label", "IF(id = 7, 0.5D, id % 2) AS dose"
    )
    model = fit_model(
        df, Task.REGRESSION, "gb", [{"trees": 3, "depth": 2, "rate": 1.0}], seed=1
    )
    assert to_indexed_pandas(
        model.predict(df.where("id IN (6, 7, 9)"))
    ).prediction.tolist() == approx([0, 1, 0], abs=1e-6)
