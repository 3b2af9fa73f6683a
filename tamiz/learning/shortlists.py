"""Find the candidates for a regression node's best split, searching all columns at once.

A split's gain is proportional to its score, deviation^2 / (left count * right count), where the deviation is the
integer node count * left label sum - left count * node label sum. Scores are compared in single precision with a
tolerance that covers all rounding error, so the candidates always include the split that an exhaustive comparison
of exact gains would choose.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tamiz.functions import vectors
from tamiz.learning.trees import Binning, take_clipped

# One packed integer accumulates both the row count (low bits) and the label sum or deviation (high bits).
# This limits the number of sampled rows per node.
_ROW_BITS = 17
MOST_ROWS = 2**_ROW_BITS - 1

# Up to this many sampled rows, sorting a node's numeric features is cheaper than building a full histogram.
SORTED_ROWS = 200

# Rows are sorted in batches sized for the CPU cache. A row's index within its batch takes this many bits.
_PLACE_BITS = 12


class SplitCandidates(NamedTuple):
    """Candidate splits: node index, split index, and the left child's sampled row count and label sum."""

    node: np.ndarray
    split: np.ndarray
    rows: np.ndarray
    labels: np.ndarray


def pack_weighted_labels(weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return weights * (labels << _ROW_BITS | 1)


def candidates_from_histograms(
    binning: Binning, histograms: np.ndarray, rows: np.ndarray, label_sums: np.ndarray
) -> Iterator[SplitCandidates]:
    """Yield candidate splits from histograms (`Binning.tables`) of `pack_weighted_labels` values.

    `rows` and `label_sums` hold each node's totals.
    """
    for chunk in vectors.iter_row_slices(*histograms.shape):
        candidates = _find_histogram_splits(
            binning, histograms[chunk], rows[chunk, None], label_sums[chunk, None]
        )
        yield candidates._replace(node=candidates.node + chunk.start)


def candidates_from_rows(
    binning: Binning,
    binned_rows: np.ndarray,
    sample: tuple[np.ndarray, ...],
    rows: np.ndarray,
    label_sums: np.ndarray,
) -> Iterator[SplitCandidates]:
    """Yield candidate splits for nodes with at most `SORTED_ROWS` rows.

    `sample` must be sorted by node. `binned_rows` holds each row's bin indices.
    """
    row, node, weights, label = sample
    starts = node.searchsorted(node[:: 2**_PLACE_BITS - SORTED_ROWS]).tolist()
    for start, end in pairwise([*starts, len(node)]):
        chunk, first_node = slice(start, end), node[start]
        totals = (
            values[first_node : node[end - 1] + 1] for values in (rows, label_sums)
        )
        batch = _Batch(
            binned_rows.take(row[chunk], axis=0).T,
            node[chunk] - first_node,
            weights[chunk],
            label[chunk],
            *totals
        )
        threshold = np.zeros(len(batch.rows), np.float32)
        if binning.edges:
            candidates, threshold = _find_numeric_splits(binning, batch)
            yield candidates._replace(node=candidates.node + first_node)
        if binning.bundles:
            candidates = _find_categorical_splits(binning, batch, threshold)
            yield candidates._replace(node=candidates.node + first_node)


class _Batch(NamedTuple):
    """All sampled rows of a group of nodes, followed by the per-node totals."""

    binned: np.ndarray
    node: np.ndarray
    draws: np.ndarray
    label: np.ndarray
    rows: np.ndarray
    labels: np.ndarray


def _find_histogram_splits(
    binning: Binning, histograms: np.ndarray, rows: np.ndarray, label_sums: np.ndarray
) -> SplitCandidates:
    (*offsets, n_numeric_splits), sums, is_occupied = (
        binning.first_splits[: len(binning.edges) + 1],
        histograms.copy(),
        histograms != 0,
    )
    # Subtracting the node's totals resets its cumulative sum at the start of each column.
    sums[:, offsets[1:]] -= label_sums << _ROW_BITS | rows
    sums[:, :n_numeric_splits] = sums[:, :n_numeric_splits].cumsum(axis=1)
    left_rows = sums & MOST_ROWS
    left_sums = sums >> _ROW_BITS
    scores = _score_splits(left_sums * rows - left_rows * label_sums, left_rows, rows)
    scores[:, binning.first_splits[len(offsets) : -1]] = 0

    idx = np.flatnonzero(
        (scores > _score_threshold(scores.max(axis=1, keepdims=True), rows))
        & is_occupied
    )
    (node, split), occupied = np.divmod(idx, histograms.shape[1]), np.flatnonzero(
        is_occupied
    )
    # Place each numeric split in the middle of the empty bins that follow it.
    n_empty = take_clipped(occupied, occupied.searchsorted(idx, "right")) - idx - 1
    return SplitCandidates(
        node,
        split + n_empty // 2 * (split < n_numeric_splits),
        left_rows.take(idx),
        left_sums.take(idx),
    )


def _find_numeric_splits(
    binning: Binning, batch: _Batch
) -> tuple[SplitCandidates, np.ndarray]:
    """Return the numeric split candidates and each node's score threshold.

    After sorting by node and bin, a node occupies the same index range in every column.
    """
    node, n_rows = batch.node, len(batch.node)
    keys = batch.binned[: len(binning.edges)].astype(np.uint32, order="C")
    keys <<= _PLACE_BITS
    keys |= (node << (_PLACE_BITS + 8) | np.arange(n_rows)).astype(np.uint32)
    keys.sort()

    # Deviations sum to 0 within a node, so the cumulative sum resets at each node boundary.
    rows = take_clipped(batch.rows, node)
    label_sums = take_clipped(batch.labels, node)
    sums = take_clipped(
        pack_weighted_labels(batch.draws, batch.label * rows - label_sums),
        keys & (2**_PLACE_BITS - 1),
    ).cumsum(axis=1)
    left_rows = sums.astype(np.uint16)
    left_rows -= take_clipped(
        (batch.rows.cumsum() - batch.rows).astype(np.uint16), node
    )
    sums >>= _ROW_BITS
    keys >>= _PLACE_BITS
    scores = _score_splits(sums, left_rows, rows)
    bins = keys.astype(np.uint8).ravel()
    scores.ravel()[:-1] *= bins[1:] != bins[:-1]

    best_scores = np.zeros(len(batch.rows), np.float32)
    np.maximum.at(best_scores, node, scores.max(axis=0))
    threshold = _score_threshold(best_scores, batch.rows)
    idx = np.flatnonzero(scores > take_clipped(threshold, node))
    column = idx // n_rows
    left_rows = take_clipped(left_rows, idx).astype(np.int64)
    position = idx - column * n_rows
    mid_bin = (
        take_clipped(bins, idx).astype(np.int16) + take_clipped(bins[1:], idx) - 1
    ) >> 1
    left_sums = (
        (take_clipped(sums, idx) + left_rows * take_clipped(label_sums, position))
        / take_clipped(rows, position)
    ).astype(np.int64)
    return (
        SplitCandidates(
            take_clipped(node, position),
            take_clipped(binning.first_splits, column) + mid_bin,
            left_rows,
            left_sums,
        ),
        threshold,
    )


def _find_categorical_splits(
    binning: Binning, batch: _Batch, threshold: np.ndarray
) -> SplitCandidates:
    """Return the categorical split candidates that also exceed the score `threshold` from the numeric splits."""
    offsets = binning.first_splits[len(binning.edges) :]
    n_nodes = np.intp(len(batch.rows))
    sums = np.zeros((offsets[-1] - offsets[0], n_nodes), np.int64)
    packed_labels = pack_weighted_labels(batch.draws, batch.label)
    for offset, bins in zip(offsets - offsets[0], batch.binned[len(binning.edges) :]):
        np.add.at(sums[offset:].ravel(), bins * n_nodes + batch.node, packed_labels)
    left_rows = sums & MOST_ROWS
    left_sums = sums >> _ROW_BITS
    scores = _score_splits(
        left_sums * batch.rows - left_rows * batch.labels, left_rows, batch.rows
    )
    scores[offsets[:-1] - offsets[0]] = 0

    idx = np.flatnonzero(
        scores > np.maximum(_score_threshold(scores.max(axis=0), batch.rows), threshold)
    )
    split = idx // n_nodes
    return SplitCandidates(
        idx - split * n_nodes,
        offsets[0] + split,
        take_clipped(left_rows, idx),
        take_clipped(left_sums, idx),
    )


def _score_splits(
    deviation: np.ndarray, left_rows: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    scores = deviation.astype(np.float32)
    left_rows = left_rows.astype(np.float32)
    denominator = rows.astype(np.float32) - left_rows
    denominator *= left_rows
    denominator += 1e-9
    scores *= scores
    scores /= denominator
    return scores


def _score_threshold(best_scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the score a candidate must exceed, allowing for gains treated as ties and for rounded means in a gain."""
    rows = rows.astype(np.float32)
    return (
        np.maximum(
            np.sqrt(best_scores) * (1 - 1e-5) - rows * np.sqrt(rows) * 2.0**-22, 0
        )
        ** 2
    )
