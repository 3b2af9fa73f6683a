"""Tests for the cost of a gradient boosting pass over all blocks."""

import numpy as np

from tamiz.learning import boosting, design
from tamiz.learning.design import Task
from tamiz.learning.model import fit_model
from tamiz.learning.trees import Binning
from tamiz.operators.blocks import Block, Blocks


def test_pass_uses_one_task_per_core_and_sends_only_latest_trees(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    passes = []
    original_reduce = Blocks.reduce

    def spy_reduce(blocks, compute, *merge):
        if getattr(compute, "func", None) is boosting._block_histograms:
            passes.append(
                (blocks.rdd.getNumPartitions(), max(map(len, compute.args[0].values())))
            )
        return original_reduce(blocks, compute, *merge)

    monkeypatch.setattr(design, "MOST_PER_TASK", 50)
    monkeypatch.setattr(boosting, "ONE_TASK_ROWS", 50)
    monkeypatch.setattr(boosting, "_PASSES_PER_CACHE", 2)
    monkeypatch.setattr(Blocks, "reduce", spy_reduce)
    df = spark.range(100 * cores).selectExpr(
        "id", "sin(id) AS a", "sin(id) + cos(id) AS label"
    )
    fit_model(
        df, Task.REGRESSION, "gb", [{"trees": 6, "depth": 1, "rate": 0.5}], seed=1
    )
    assert passes == [(cores, 0), (cores, 1)] * 3


def test_levels_below_root_aggregate_at_most_half_the_rows(spark, monkeypatch):
    n_aggregated = spark.sparkContext.accumulator(0)
    original_amounts = boosting.Ensemble.amounts

    class CountingEnsemble(boosting.Ensemble):
        def amounts(self, margins, labels):
            n_aggregated.add(len(labels))
            return original_amounts(self, margins, labels)

    monkeypatch.setattr(boosting, "ONE_TASK_ROWS", 50)
    monkeypatch.setattr(boosting.Ensemble, "empty", CountingEnsemble.empty)
    df = spark.range(1000).selectExpr(
        "id", "sin(id) AS a", "cos(3 * id) AS b", "sin(id) + cos(id) AS label"
    )
    fit_model(
        df, Task.REGRESSION, "gb", [{"trees": 2, "depth": 4, "rate": 0.5}], seed=1
    )
    assert 2 * 1000 < n_aggregated.value <= 2 * (1000 + 3 * 500)


def test_root_row_counts_are_computed_once_for_all_trees(monkeypatch):
    binning = Binning([np.array([0.5, 1.5])], [])
    count_only_flags = []
    original_totals = Binning.totals

    def spy_totals(self, binned, amounts=None):
        count_only_flags.append(amounts is None)
        return original_totals(self, binned, amounts)

    monkeypatch.setattr(Binning, "totals", spy_totals)
    empty_trees = np.empty((0, 1), np.int32), np.empty((0, 2)), np.empty(0, np.int32)
    ensembles = {
        (0, i): boosting.Ensemble(False, binning, 0.5, 1.0, 1.0, *empty_trees)
        for i in range(2)
    }
    block = Block(
        0,
        np.arange(4),
        np.array([[0, 2, 2, 0]], np.uint8),
        np.array([2.0, 3.0, 5.0, 8.0]),
    )
    for _ in range(3):
        block = boosting._with_margins(ensembles, block)
        for histograms in boosting._block_histograms(ensembles, block).values():
            assert histograms.tolist() == [[[0, 2 + 8j, 0, 2 + 6j]]]
    assert sum(count_only_flags) == 1
