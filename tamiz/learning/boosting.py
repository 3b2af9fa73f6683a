"""Gradient-boosted trees (Friedman, 2001), with each split chosen using all training rows.

Trees are grown level by level from residual histograms, which are aggregated over all blocks in a single pass for
all folds and settings. Each tree is a complete binary tree stored as an array of splits, where node i has children
2i + 1 and 2i + 2. Histogram entries are complex numbers, count + 1j * residual sum, so one addition updates both.

The overhead of launching a pass exceeds the cost of aggregating `ONE_TASK_ROWS` rows, so up to that size training is
parallelised by ensemble instead of by row. The sums are exact, so both strategies produce bit-identical trees.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from tamiz.functions import vectors
from tamiz.learning import trees
from tamiz.learning.design import Design, Fold, Task, append_predictions
from tamiz.learning.trees import NO_SPLIT, Binning, take_clipped
from tamiz.operators.blocks import Block, Blocks
from tamiz.runtime import tune_worker

ONE_TASK_ROWS = 250_000

# Row margins are re-cached from a checkpoint cache every `_PASSES_PER_CACHE` passes. The checkpoint is rebuilt from
# the binned rows every `_CHECKPOINT_INTERVAL` cache refreshes, which keeps the lineage bounded.
_PASSES_PER_CACHE = 16
_CHECKPOINT_INTERVAL = 8

_MIN_HESSIAN = 1e-3

# Key for the per-bin row counts, which are stored alongside the margins in a block's state.
_COUNTS = "counts"

# Identifies an ensemble by its fold and the index of its (depth, rate) pair in the parameter grid.
Key = tuple[int, int]


@dataclass(frozen=True)
class Ensemble:
    """A base margin plus complete binary trees, one per array row. Leaf `values` already include the learning rate.

    Residuals are summed as integer multiples of `unit`. `sprout` holds the splits of the tree under construction.
    For each pair of its sibling leaves, only the one flagged in `is_smaller` is aggregated; the other's histogram is
    derived by subtraction from `parents`.
    """

    is_classifier: bool
    binning: Binning
    rate: float
    base: float
    unit: float
    splits: np.ndarray
    values: np.ndarray
    sprout: np.ndarray
    parents: np.ndarray | None = None
    is_smaller: np.ndarray | None = None

    @classmethod
    def empty(
        cls, fold: Fold, is_classifier: bool, binning: Binning, depth: int, rate: float
    ) -> "Ensemble":
        # Use the smallest power of two for which residuals of up to 16 times the label range still sum exactly.
        scale = 2.0 ** math.frexp(fold.label.high - fold.label.low)[1]
        unit = scale * 2.0 ** (fold.n_rows.bit_length() - 49)
        # Round the mean because its least significant digits depend on row order.
        mean = round(fold.label.mean / scale * 2**30) * scale / 2**30
        base = (
            math.log(max(mean, 1e-9) / max(1 - mean, 1e-9)) if is_classifier else mean
        )
        empty_trees = (
            np.empty((0, 2**depth - 1), np.int32),
            np.empty((0, 2**depth)),
            np.empty(0, np.int32),
        )
        return cls(is_classifier, binning, rate, base, unit, *empty_trees)

    def __len__(self) -> int:
        return len(self.values)

    def after(self, n_trees: int) -> "Ensemble":
        """Return a copy without `parents` or the first `n_trees` trees, for margins that already include those trees."""
        return replace(
            self,
            splits=self.splits[n_trees:],
            values=self.values[n_trees:],
            parents=None,
        )

    def margins(
        self,
        binned: np.ndarray,
        tree_slice: slice = slice(None),
        before: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each row's margin after applying the selected trees, starting from `before` or the base margin."""
        margins = (
            np.full(binned.shape[1], self.base) if before is None else before.copy()
        )
        for tree, values in zip(self.splits[tree_slice], self.values[tree_slice]):
            margins += take_clipped(
                values, find_leaf_indices(self.binning, tree, binned)
            )
        return margins

    def predict(self, binned: np.ndarray, n_trees: int) -> np.ndarray:
        margins = self.margins(binned, slice(n_trees))
        return vectors.sigmoid(margins) if self.is_classifier else margins

    def amounts(self, margins: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return each row's quantised gradient statistics: its residual and, for log loss, its Hessian."""
        predicted = vectors.sigmoid(margins) if self.is_classifier else margins
        residuals = np.rint((labels - predicted) / self.unit)
        return (
            [residuals, np.rint(predicted * (1 - predicted) / self.unit)]
            if self.is_classifier
            else [residuals]
        )

    def histograms(
        self,
        binned: np.ndarray,
        labels: np.ndarray,
        before: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Aggregate row counts and gradient statistics by bin, for the root or the smaller leaf of each sibling pair.

        Trees are applied on top of the margins in `before`. `counts` holds the per-bin row counts shared by all roots.
        """
        if not len(self.sprout):
            gradient_stats = self.amounts(self.margins(binned, before=before), labels)
            residuals, *hessians = (
                self.binning.totals(binned, stat) for stat in gradient_stats
            )
            return np.array([counts + 1j * residuals, *hessians])[:, None]
        leaf = find_leaf_indices(self.binning, self.sprout, binned)
        idx = np.flatnonzero(take_clipped(self.is_smaller, leaf))
        node, binned = (take_clipped(leaf, idx) >> 1).astype(np.intp), binned.take(
            idx, axis=1, mode="clip"
        )
        residuals, *hessians = self.amounts(
            self.margins(binned, before=take_clipped(before, idx)),
            take_clipped(labels, idx),
        )
        build_histograms = partial(
            self.binning.tables, binned, node, len(self.is_smaller) // 2
        )
        return np.array(
            [build_histograms(1 + 1j * residuals), *map(build_histograms, hessians)]
        )

    def deepened(self, aggregated: np.ndarray) -> "Ensemble":
        """Return a copy grown by one level using the `histograms` of all rows. Final leaf values are Newton steps."""
        histograms = aggregated
        if len(self.sprout):
            histograms = (self.parents - aggregated).repeat(2, axis=1)
            histograms[:, self.is_smaller] = aggregated
        left_sums = histograms.copy()
        for start, end in pairwise(
            self.binning.first_splits[: len(self.binning.edges) + 1]
        ):
            np.cumsum(left_sums[..., start:end], axis=-1, out=left_sums[..., start:end])
        left_sums[..., NO_SPLIT] = histograms[
            ..., slice(*self.binning.first_splits[:2])
        ].sum(axis=-1)
        level_splits = _best_splits(left_sums[0], self.binning)
        best_left = left_sums[:, np.arange(len(level_splits)), level_splits]
        leaf_sums = np.stack(
            [best_left, left_sums[..., NO_SPLIT] - best_left], axis=-1
        ).reshape(len(left_sums), -1)
        if (
            len(current_tree := np.append(self.sprout, level_splits))
            < self.splits.shape[1]
        ):
            is_smaller = leaf_sums[0].real.reshape(-1, 2).argmin(
                axis=1, keepdims=True
            ) == np.arange(2)
            return replace(
                self,
                sprout=current_tree,
                parents=histograms,
                is_smaller=is_smaller.ravel(),
            )

        hessians = (
            leaf_sums[1].real * self.unit if self.is_classifier else leaf_sums[0].real
        )
        values = (
            self.rate
            * leaf_sums[0].imag
            * self.unit
            / np.maximum(hessians, _MIN_HESSIAN)
        )
        splits = np.vstack([self.splits, current_tree])
        values = np.vstack([self.values, values])
        return replace(
            self,
            splits=splits,
            values=values,
            sprout=level_splits[:0],
            parents=None,
            is_smaller=None,
        )


@dataclass(frozen=True)
class BoostedFit:
    """Fitted `ensembles` per fold. Each setting is (ensemble index, tree count), so smaller counts need no refit."""

    ensembles: list[list[Ensemble]]
    settings: list[tuple[int, int]]

    def predict(self, rows: DataFrame) -> DataFrame:
        def predict_fold(fold: int, x: np.ndarray) -> np.ndarray:
            fold_ensembles = self.ensembles[fold]
            binned = fold_ensembles[0].binning(x)
            return np.column_stack(
                [
                    fold_ensembles[idx].predict(binned, n_trees)
                    for idx, n_trees in self.settings
                ]
            )

        return append_predictions(rows, predict_fold)


def fit_boosting(design: Design, settings: Sequence[dict]) -> BoostedFit:
    """Fit boosted trees for each setting of `trees`, `depth` and `rate`, minimising log loss or squared error."""
    is_classifier = design.task is Task.CLASSIFICATION
    binnings = trees.fit_binnings(design)
    grid = sorted(
        {(setting["depth"], setting["rate"]) for setting in settings}, reverse=True
    )
    model_specs = [
        (grid.index((setting["depth"], setting["rate"])), setting["trees"])
        for setting in settings
    ]
    ensembles, sizes = {}, {}
    for grid_idx, params in enumerate(grid):
        for fold_idx, fold in enumerate(design.folds):
            ensembles[fold_idx, grid_idx] = Ensemble.empty(
                fold, is_classifier, binnings[fold_idx], *params
            )
            sizes[fold_idx, grid_idx] = max(
                n_trees for idx, n_trees in model_specs if idx == grid_idx
            )
    boost = (
        _boost_by_ensemble
        if design.folds[0].n_rows <= ONE_TASK_ROWS
        else _boost_by_block
    )
    fitted = boost(trees.bin_blocks(design, binnings), ensembles, sizes)
    return BoostedFit(
        [
            [fitted[fold, idx] for idx in range(len(grid))]
            for fold in range(len(binnings))
        ],
        model_specs,
    )


def find_leaf_indices(
    binning: Binning, tree: np.ndarray, binned: np.ndarray
) -> np.ndarray:
    """Return the index of the leaf that each row reaches in a complete binary tree."""
    (column, low, span), node_idx = binning.layout, np.zeros(
        binned.shape[1], np.min_scalar_type(len(tree))
    )
    for level in range(len(tree).bit_length()):
        splits = tree[2**level - 1 : 2 ** (level + 1) - 1]
        if len(splits) > 16:
            goes_right = binning.goes_right(
                splits.take(node_idx), binned, np.arange(len(node_idx))
            )
        else:
            # With few nodes, comparing entire columns is several times faster than a per-row lookup.
            goes_right = np.zeros(len(node_idx), bool)
            for node, split in enumerate(splits):
                goes_right |= (binned[column[split]] - low[split] > span[split]) & (
                    node_idx == node
                )
        node_idx = 2 * node_idx + goes_right
    return node_idx


def _best_splits(left_sums: np.ndarray, binning: Binning) -> np.ndarray:
    """Return the split that most reduces squared error at each node, given every candidate's left-child sums."""
    totals = left_sums[:, [NO_SPLIT]]
    mean = totals.imag / np.maximum(totals.real, 1)
    gain = trees.split_gains(
        np.maximum(left_sums.real, 1), left_sums.imag, totals.real, mean
    ) * (left_sums.real > 0)
    nodes = np.arange(len(left_sums))
    first_best = gain.argmax(axis=1)
    # Empty bins of a numeric feature produce equivalent splits, so use the middle threshold.
    column = binning.layout.column
    n_tied = (
        (left_sums == left_sums[nodes, first_best, None])
        & (column == column[first_best, None])
    ).sum(axis=1)
    midpoint = first_best + (n_tied - 1) // 2 * (
        column[first_best] < len(binning.edges)
    )
    return np.where(gain[nodes, first_best] > 0, midpoint, NO_SPLIT).astype(np.int32)


def _boost_by_block(
    blocks: Blocks, grown: dict[Key, Ensemble], sizes: dict[Key, int]
) -> dict[Key, Ensemble]:
    """Train with one pass over all blocks per level. Blocks cache margins in `state`, so tasks receive only new trees."""

    def get_unfinished(applied: dict[Key, Ensemble]) -> dict[Key, Ensemble]:
        return {
            key: model.after(len(applied.get(key, ())))
            for key, model in grown.items()
            if len(model) < sizes[key]
        }

    blocks = blocks.gathered()
    while checkpoint_ensembles := get_unfinished({}):
        with blocks.map(partial(_with_margins, checkpoint_ensembles)) as checkpoint:
            for _ in range(_CHECKPOINT_INTERVAL):
                if not (cached_ensembles := get_unfinished({})):
                    break
                with checkpoint.map(
                    partial(_with_margins, get_unfinished(checkpoint_ensembles))
                ) as cached:
                    for _ in range(_PASSES_PER_CACHE):
                        if active_ensembles := get_unfinished(cached_ensembles):
                            histograms = cached.reduce(
                                partial(_block_histograms, active_ensembles)
                            )
                            grown = grown | {
                                key: grown[key].deepened(sums)
                                for key, sums in histograms.items()
                            }
    return grown


def _with_margins(ensembles: dict[Key, Ensemble], block: Block) -> Block:
    models = {
        key: ensemble for key, ensemble in ensembles.items() if key[0] == block.fold
    }
    previous = block.state or {}
    state = {
        key: models[key].margins(block.x, before=previous.get(key)) for key in models
    }
    if models:
        state[_COUNTS] = (
            previous[_COUNTS]
            if previous
            else next(iter(models.values())).binning.totals(block.x)
        )
    return block._replace(state=state)


def _block_histograms(
    ensembles: dict[Key, Ensemble], block: Block
) -> dict[Key, np.ndarray]:
    models = {
        key: ensemble for key, ensemble in ensembles.items() if key[0] == block.fold
    }
    return {
        key: models[key].histograms(
            block.x, block.y, block.state[key], block.state[_COUNTS]
        )
        for key in models
    }


def _boost_by_ensemble(
    blocks: Blocks, empty: dict[Key, Ensemble], sizes: dict[Key, int]
) -> dict[Key, Ensemble]:
    """Train each ensemble in its own task, which receives a copy of its fold's blocks."""
    keys = list(empty)

    def fit_partition(
        partition: Iterator[tuple[int, Block]],
    ) -> Iterator[tuple[Key, Ensemble]]:
        tune_worker()
        (task_idx, *_), fold_blocks = zip(*partition)
        rows = trees.concat_blocks(fold_blocks)
        ensemble = empty[keys[task_idx]]
        margins = ensemble.margins(rows.x)
        counts = ensemble.binning.totals(rows.x)
        for n_trees in range(sizes[keys[task_idx]]):
            while len(ensemble) == n_trees:
                ensemble = ensemble.deepened(
                    ensemble.after(n_trees).histograms(rows.x, rows.y, margins, counts)
                )
            margins = ensemble.margins(rows.x, slice(n_trees, None), margins)
        yield keys[task_idx], ensemble

    replicated = blocks.rdd.flatMap(
        lambda block: [(i, block) for i, key in enumerate(keys) if key[0] == block.fold]
    )
    return (
        replicated.partitionBy(len(keys), int)
        .mapPartitions(fit_partition)
        .collectAsMap()
    )
