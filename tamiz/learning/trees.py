"""Feature binning and split utilities shared by random forests and gradient boosting.

A binned column stores a one-byte bin index per row. A numeric value's bin is the number of edges below it; a
bundle of one-hot features uses its 1-based category index. All candidate splits share one index space, covering
"bin <= threshold" for numeric features and "bin == category" for bundles.

Both learners sum only integers, which is exact in any order, so the trees don't depend on how the rows
are partitioned.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tamiz.learning.design import Design
from tamiz.operators.blocks import Block, Blocks

# Sentinel split index that sends all rows left.
NO_SPLIT = 0

# Bin indices must fit in one byte.
MOST_BINS = 255

# Bin edges come from counts of all values, quantized to this many leading bits of their distance from the median.
_COUNTED_BITS = 10

# Offset each edge slightly from the midpoint of two values, so rounding doesn't decide the bin of a value there.
_BIN_EDGE_FRACTION = 0.500001


class SplitLayout(NamedTuple):
    """The column of each split, and the inclusive range of bins from `low` to `low + span` that go left."""

    column: np.ndarray
    low: np.ndarray
    span: np.ndarray


class Buckets(NamedTuple):
    """A mergeable quantile sketch of one numeric feature: sorted narrow buckets, each with a count, min and max."""

    keys: np.ndarray
    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, median: float) -> "Buckets":
        values = np.sort(values)
        bits = np.abs(values - median).view(np.int64) >> (52 - _COUNTED_BITS)
        return cls(
            np.where(values < median, -bits, bits),
            np.ones(len(values), np.int64),
            values,
            values,
        )._pooled()

    def merged(self, other: "Buckets") -> "Buckets":
        order = np.append(self.keys, other.keys).argsort(kind="stable")
        return Buckets(
            *(np.append(left, right)[order] for left, right in zip(self, other))
        )._pooled()

    def edges(self, n_bins: int) -> np.ndarray:
        """Return bin edges between all adjacent buckets, or at quantiles if there are more than `n_bins` buckets."""
        left_idx = np.arange(len(self.keys) - 1)
        cum_counts = self.counts.cumsum()
        if len(self.keys) > n_bins:
            quantiles = cum_counts.searchsorted(
                np.arange(1, n_bins) * cum_counts[-1] // n_bins, "right"
            )
            left_idx = np.unique(np.minimum(quantiles, len(self.keys) - 2))
        gaps = self.lows[left_idx + 1] - self.highs[left_idx]
        return self.highs[left_idx] + _BIN_EDGE_FRACTION * gaps

    def _pooled(self) -> "Buckets":
        starts = np.flatnonzero(np.append(True, self.keys[1:] != self.keys[:-1]))
        reducers = (np.minimum, np.add, np.minimum, np.maximum)
        return Buckets(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )


@dataclass(frozen=True)
class Binning:
    """Maps feature vectors to bin indices: one byte per numeric feature, using `edges`, and one per one-hot bundle."""

    edges: list[np.ndarray]
    bundles: list[int]

    @classmethod
    def of(
        cls, numeric_buckets: list[Buckets], category_counts: list[int]
    ) -> "Binning":
        bundles = [
            min(MOST_BINS, n - offset)
            for n in category_counts
            for offset in range(0, n, MOST_BINS)
        ]
        return cls([buckets.edges(MOST_BINS) for buckets in numeric_buckets], bundles)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Return the bin indices, with shape (n_columns, n_rows)."""
        binned = [
            np.searchsorted(edges, values) for edges, values in zip(self.edges, x.T)
        ]
        for size, end in zip(self.bundles, len(self.edges) + np.cumsum(self.bundles)):
            binned.append(x[:, end - size : end] @ np.arange(1.0, size + 1))
        return np.array(binned).astype(np.uint8)

    @cached_property
    def n_grades(self) -> list[int]:
        return [len(edges) + 1 for edges in self.edges] + [
            size + 1 for size in self.bundles
        ]

    @cached_property
    def first_splits(self) -> np.ndarray:
        """The split index of each column's first bin, followed by the total number of splits."""
        return np.cumsum([NO_SPLIT + 1, *self.n_grades])

    @cached_property
    def layout(self) -> SplitLayout:
        splits = [(0, 0, MOST_BINS)]
        for column, n_bins in enumerate(self.n_grades):
            is_numeric = column < len(self.edges)
            splits += [
                (column, 0, bin_idx) if is_numeric else (column, bin_idx, 0)
                for bin_idx in range(n_bins)
            ]
        return SplitLayout(*map(np.array, zip(*splits), (np.intp, np.uint8, np.uint8)))

    def goes_right(
        self, splits: np.ndarray, binned: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Return whether each split sends its corresponding row to the right child."""
        column, low, span = self.layout
        bins = take_clipped(
            binned, take_clipped(column * binned.shape[1], splits) + row_idx
        )
        return bins - take_clipped(low, splits) > take_clipped(span, splits)

    def tables(
        self,
        binned: np.ndarray,
        node_idx: np.ndarray,
        n_nodes: int,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Build per-node histograms by summing `weights` per bin, storing each bin at its split index."""
        histograms = np.zeros((n_nodes, self.first_splits[-1]), weights.dtype)
        node_offsets = node_idx * self.first_splits[-1]
        for column_offset, bins in zip(self.first_splits, binned):
            np.add.at(histograms.ravel()[column_offset:], node_offsets + bins, weights)
        return histograms

    def totals(
        self, binned: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Build one histogram over all rows, summing floating-point `weights` if given and counting rows otherwise."""
        return np.concatenate(
            [
                [0],
                *(
                    np.bincount(bins, weights, n)
                    for bins, n in zip(binned, self.n_grades)
                ),
            ]
        )


def take_clipped(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at `indices`. Clipping the indices is twice as fast as bounds checking."""
    return values.take(indices, mode="clip")


def fit_binnings(design: Design) -> list[Binning]:
    """Fit each fold's binning in a single pass over all its rows."""
    medians = [fold.preprocessor.scaled_medians() for fold in design.folds]

    def build_buckets(block: Block) -> dict:
        numeric_columns = enumerate(zip(block.x.T, medians[block.fold]))
        return {
            (block.fold, column): Buckets.of(values, median)
            for column, (values, median) in numeric_columns
        }

    buckets = design.blocks.reduce(build_buckets, Buckets.merged)
    return [
        Binning.of(
            [buckets[fold_idx, column] for column in range(len(medians[fold_idx]))],
            [len(values) for _, values in fold.preprocessor.categories.values()],
        )
        for fold_idx, fold in enumerate(design.folds)
    ]


def bin_blocks(design: Design, binnings: list[Binning]) -> Blocks:
    return design.blocks.map(
        lambda block: block._replace(x=binnings[block.fold](block.x))
    )


def concat_blocks(blocks: list[Block]) -> Block:
    """Concatenate binned blocks from the same fold."""
    _, ids, binned, labels, _ = zip(*blocks)
    return Block(
        blocks[0].fold, np.concatenate(ids), np.hstack(binned), np.concatenate(labels)
    )


def split_gains(
    left_weight: np.ndarray,
    left_total: np.ndarray,
    weight: np.ndarray,
    mean: np.ndarray,
) -> np.ndarray:
    """Compute the reduction in squared error per unit of node weight, for splits with a non-empty left child.

    For 0/1 labels this is the Gini criterion. The gain is exactly 0 if all rows go left.
    """
    gain = left_total / left_weight
    gain -= mean
    gain *= gain
    gain *= left_weight
    gain /= weight - left_weight + 1e-9
    return gain
