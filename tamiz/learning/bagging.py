"""Bootstrap sampling and split selection for random forest trees.

Bootstrap weights are derived from a hash of the row and tree, and a node's random feature order from a hash of its
path. A node's split therefore depends only on its rows, regardless of where they are aggregated.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np

from tamiz.functions import vectors
from tamiz.learning import shortlists
from tamiz.learning.design import Design, Task
from tamiz.learning.shortlists import SplitCandidates
from tamiz.learning.trees import (
    NO_SPLIT,
    Binning,
    fit_binnings,
    take_clipped,
    split_gains,
)

# Labels are quantized to integers of at most this many bits, and bootstrap weights are below 16.
_LABEL_BITS = 28
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(15)])

# Above this many (node, bin) pairs per row, sorting the rows is cheaper than building a dense histogram.
_MAX_HISTOGRAM_SPARSITY = 40

# Features are tied if their gains are at least this fraction of the maximum gain.
_GAIN_TIE_RATIO = 1 - 1e-6


class Nodes(NamedTuple):
    """A batch of nodes, each with its tree id, path hash, bootstrap row count and label sum."""

    tree: np.ndarray
    path: np.ndarray
    rows: np.ndarray
    labels: np.ndarray

    def only(self, indexer: np.ndarray | slice) -> "Nodes":
        return Nodes(*(values[indexer] for values in self))


class BootstrapSample(NamedTuple):
    """Sampled rows, each with its index in the binned data, node, bootstrap weight and label."""

    row: np.ndarray
    node: np.ndarray
    draws: np.ndarray
    labels: np.ndarray


class Tally(NamedTuple):
    """Sparse column histogram: sorted non-empty (node, bin) pairs with cumulative row counts and label sums."""

    node: np.ndarray
    grade: np.ndarray
    rows: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> "Tally":
        """Build a histogram from row counts and label sums sorted by `keys`, where a key is 256 * node + bin."""
        ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
        keys = keys.take(ends)
        return cls(
            keys >> 8,
            keys.astype(np.uint8),
            rows.cumsum().take(ends),
            labels.cumsum().take(ends),
        )

    def merged(self, other: "Tally") -> "Tally":
        keys = np.concatenate([hist.node << 8 | hist.grade for hist in (self, other)])
        order = keys.argsort(kind="stable")
        return Tally.of(
            keys[order],
            *(
                np.concatenate(pair)[order]
                for pair in zip(self.amounts(), other.amounts())
            ),
        )

    def amounts(self) -> tuple[np.ndarray, np.ndarray]:
        return np.diff(self.rows, prepend=0), np.diff(self.labels, prepend=0)


@dataclass(frozen=True)
class Bagging:
    """Sampling and split logic for one fold's trees. Labels from `low` to `high` are quantized into `steps` steps.

    Classifiers weight label 1 by `balance`, which gives both classes equal total weight, and evaluate
    sqrt(n_features) features per split. Regressors have no `balance` and evaluate all features.
    """

    binning: Binning
    seed: int
    low: float
    high: float
    steps: int
    balance: float | None

    @classmethod
    def of(cls, design: Design) -> list["Bagging"]:
        baggings = []
        for fold, binning in zip(design.folds, fit_binnings(design)):
            steps = 2 ** min(_LABEL_BITS, 61 - fold.n_rows.bit_length()) - 1
            pos_weight = None
            if design.task is Task.CLASSIFICATION:
                n_positives = round(fold.label.mean * fold.n_rows)
                steps = 1
                pos_weight = (fold.n_rows - n_positives) / n_positives
            baggings.append(
                cls(
                    binning,
                    design.seed,
                    fold.label.low,
                    fold.label.high,
                    steps,
                    pos_weight,
                )
            )
        return baggings

    def whole_labels(self, labels: np.ndarray) -> np.ndarray:
        return np.rint(
            (labels - self.low) / (self.high - self.low or 1) * self.steps
        ).astype(np.int64)

    def draws(self, tree: int, ids: np.ndarray) -> np.ndarray:
        """Return each row's Poisson bootstrap weight for the given tree."""
        weights = np.zeros(len(ids), np.uint8)
        for chunk in vectors.iter_row_slices(len(ids), 4):
            uniform = vectors.hash_to_uniform(ids[chunk], self.seed * 2**32 + int(tree))
            chunk_weights = weights[chunk]
            for threshold in _POISSON_CDF[_POISSON_CDF < uniform.max()]:
                chunk_weights += (uniform > threshold).view(np.uint8)
        return weights.astype(np.int64)

    def roots(self, trees: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> Nodes:
        return Nodes(trees, _next_path_hash(trees, self.seed), rows, labels)

    def votes(self, nodes: Nodes) -> np.ndarray:
        """Return each node's mean label in fixed point, as `prediction` expects. An empty root gets the midpoint."""
        weight = np.maximum(self._weight(nodes.rows, nodes.labels), 1e-300)
        scaled_mean = np.where(
            nodes.rows > 0,
            (self.balance or 1) * nodes.labels / weight / self.steps,
            0.5,
        )
        return np.rint(scaled_mean * 2**_LABEL_BITS)

    def prediction(self, total_votes: np.ndarray, n_trees: np.ndarray) -> np.ndarray:
        scaled_mean = total_votes / n_trees / 2**_LABEL_BITS
        return np.clip(
            self.low + (self.high - self.low) * scaled_mean, self.low, self.high
        )

    def tallies(
        self,
        binned: np.ndarray,
        row: np.ndarray,
        node: np.ndarray,
        draws: np.ndarray,
        labels: np.ndarray,
    ) -> Iterator[Tally]:
        """Build each column's histogram of the given rows, using a dense array or, for sparse nodes, a sort."""
        return _tallies(
            (take_clipped(bins, row) for bins in binned),
            self.binning.n_grades,
            node,
            draws,
            labels,
        )

    def split(
        self, nodes: Nodes, histograms: Iterable[Tally]
    ) -> tuple[np.ndarray, Nodes]:
        """Return each node's best split, and the left and right children of the nodes that split."""
        weight = self._weight(nodes.rows, nodes.labels)
        mean = nodes.labels / weight
        n_nodes = len(weight)
        n_numeric = len(self.binning.edges)
        row_offsets = nodes.rows.cumsum() - nodes.rows
        label_offsets = nodes.labels.cumsum() - nodes.labels
        best_gains = np.zeros(self._first_features[-1] * n_nodes)
        candidates = []
        for column, hist in enumerate(histograms):
            slot = hist.node + self._first_features[column] * n_nodes
            if column < n_numeric:
                rows = hist.rows - row_offsets.take(hist.node)
                labels = hist.labels - label_offsets.take(hist.node)
            else:
                rows, labels = hist.amounts()
                slot += (np.maximum(hist.grade, 1) - 1) * np.int64(n_nodes)
            gain = split_gains(
                self._weight(rows, labels),
                labels,
                weight.take(hist.node),
                mean.take(hist.node),
            )
            if column >= n_numeric:
                gain *= hist.grade > 0
            np.maximum.at(best_gains, slot, gain)
            candidates.append((hist, slot, gain, rows, labels))

        selected = self._choose_features(
            best_gains.reshape(-1, n_nodes), nodes.path
        ) * n_nodes + np.arange(n_nodes)
        selected = selected[
            (best_gains[selected] > 0) & (nodes.labels < nodes.rows * self.steps)
        ]
        selected_gains = np.full(len(best_gains), -1.0)
        selected_gains[selected] = best_gains[selected]
        splits, left_rows, left_labels = np.full((3, n_nodes), NO_SPLIT)
        for column, (hist, slot, gain, rows, labels) in enumerate(candidates):
            idx = np.flatnonzero(gain == selected_gains.take(slot))
            idx = idx[np.diff(hist.node[idx], prepend=-1) > 0]
            node = hist.node[idx]
            bin_idx = hist.grade[idx].astype(np.int64)
            # For numeric features, place the threshold midway through the empty bins that follow.
            bin_idx = (
                (bin_idx + hist.grade[idx + 1] - 1) // 2
                if column < n_numeric
                else bin_idx
            )
            splits[node] = self.binning.first_splits[column] + bin_idx
            left_rows[node], left_labels[node] = rows[idx], labels[idx]
        return splits, _build_child_nodes(nodes, splits, left_rows, left_labels)

    def splitter(
        self, binned: np.ndarray
    ) -> Callable[[Nodes, BootstrapSample], tuple[np.ndarray, Nodes]]:
        """Return a `split` equivalent for impure nodes whose full sample is in memory and sorted by node."""
        if not self.balance:
            return partial(self._split_by_shortlist, binned.T.copy())
        return partial(self._split_by_turns, binned)

    def choose(
        self, nodes: Nodes, listed: Iterable[SplitCandidates]
    ) -> tuple[np.ndarray, Nodes]:
        """Select regression splits like `split`, computing exact gains and feature order only for the candidates."""
        node, split, rows, labels = map(np.concatenate, zip(*listed))

        def max_over_node(values: np.ndarray, node: np.ndarray) -> np.ndarray:
            node_max = np.zeros(len(nodes.rows), values.dtype)
            np.maximum.at(node_max, node, values)
            return take_clipped(node_max, node)

        gain = self._gains(nodes, node, rows, labels)
        sort_key = take_clipped(self._split_factors, split) * take_clipped(
            (nodes.path | 1).astype(np.uint32), node
        )
        sort_key *= (gain >= max_over_node(gain, node) * _GAIN_TIE_RATIO) & (gain > 0)
        idx = np.flatnonzero(
            (sort_key == max_over_node(sort_key, node)) & (sort_key > 0)
        )
        idx = idx[gain[idx] == max_over_node(gain[idx], node[idx])]
        priority = self.binning.first_splits[-1] - split[idx]
        idx = idx[priority == max_over_node(priority, node[idx])]
        result = np.full((3, len(nodes.rows)), NO_SPLIT)
        for output, values in zip(result, (split, rows, labels)):
            output[node[idx]] = values[idx]
        return result[0], _build_child_nodes(nodes, *result)

    def _split_by_shortlist(
        self, row_bins: np.ndarray, nodes: Nodes, sample: BootstrapSample
    ) -> tuple[np.ndarray, Nodes]:
        if nodes.rows.max() > shortlists.SORTED_ROWS:
            return self.split(nodes, self.tallies(row_bins.T, *sample))
        return self.choose(
            nodes,
            shortlists.candidates_from_rows(
                self.binning, row_bins, sample, nodes.rows, nodes.labels
            ),
        )

    def _split_by_turns(
        self, binned: np.ndarray, nodes: Nodes, sample: BootstrapSample
    ) -> tuple[np.ndarray, Nodes]:
        """Split classifier nodes, building histograms only for sampled numeric features and once per one-hot bundle."""
        n_numeric = len(self.binning.edges)
        active = np.arange(len(nodes.rows))
        category_totals = self._category_totals(binned, sample, len(active))
        untried = (category_totals[0] > 0) & (category_totals[0] < nodes.rows)
        untried[:n_numeric] = True

        sort_keys = self._turns(nodes.path)
        cutoff = _feature_subset_cutoff(sort_keys)
        result = np.full((3, len(active)), NO_SPLIT)
        while len(active := active[untried[:, active].any(axis=0)]):
            pending = untried[:, active]
            active_keys = sort_keys[:, active]
            limit = np.maximum(
                cutoff[active],
                np.where(pending, active_keys, np.uint32(2**32 - 1)).min(axis=0),
            )
            feature, idx = np.nonzero(pending & (active_keys <= limit))
            untried[feature, active[idx]] = False
            gains = np.zeros(active_keys.shape)
            candidate_idx = np.zeros(active_keys.shape, np.intp)
            column = self._first_features.searchsorted(feature, "right") - 1
            is_numeric = feature < n_numeric
            splits = (
                self.binning.first_splits[column]
                + feature
                - self._first_features[column]
                + 1
            )
            candidates = np.vstack([splits, category_totals[:, feature, active[idx]]])
            if is_numeric.any():
                candidates[:, is_numeric] = self._best_cuts(
                    binned, nodes, sample, active[idx[is_numeric]], feature[is_numeric]
                )
            gains[feature, idx] = self._gains(nodes, active[idx], *candidates[1:])
            candidate_idx[feature, idx] = np.arange(len(idx))
            selected = _argmax_with_tiebreak(gains, active_keys), np.arange(len(active))
            is_split = gains[selected] > 0
            result[:, active[is_split]], active = (
                candidates[:, candidate_idx[selected][is_split]],
                active[~is_split],
            )
        return result[0], _build_child_nodes(nodes, *result)

    def _category_totals(
        self, binned: np.ndarray, sample: BootstrapSample, n_nodes: int
    ) -> np.ndarray:
        """Return the count and label sum of the rows with each indicator set, indexed by feature and node."""
        n_numeric = len(self.binning.edges)
        totals = np.zeros((2, self._first_features[-1], n_nodes), np.int64)
        bundles = (take_clipped(bins, sample.row) for bins in binned[n_numeric:])
        histograms = _tallies(
            bundles,
            self.binning.n_grades[n_numeric:],
            sample.node,
            sample.draws,
            sample.labels,
        )
        for offset, hist in zip(self._first_features[n_numeric:-1], histograms):
            known = np.flatnonzero(hist.grade)
            totals[:, offset + hist.grade[known] - 1, hist.node[known]] = np.take(
                hist.amounts(), known, axis=1
            )
        return totals

    def _best_cuts(
        self,
        binned: np.ndarray,
        nodes: Nodes,
        sample: BootstrapSample,
        node: np.ndarray,
        column: np.ndarray,
    ) -> np.ndarray:
        """Return the best split, left row count and left label sum for each (node, numeric column) pair."""
        bounds = sample.node.searchsorted(np.arange(len(nodes.rows) + 1))
        nodes = nodes.only(node)
        sizes = np.diff(bounds)[node]
        pairs = np.arange(len(node))
        idx = np.arange(sizes.sum()) + (bounds[node] - sizes.cumsum() + sizes).repeat(
            sizes
        )
        bins = take_clipped(
            binned,
            (column * binned.shape[1]).repeat(sizes) + take_clipped(sample.row, idx),
        )
        (hist,) = _tallies(
            [bins],
            [256],
            pairs.repeat(sizes),
            take_clipped(sample.draws, idx),
            take_clipped(sample.labels, idx),
        )

        rows = hist.rows - (nodes.rows.cumsum() - nodes.rows).take(hist.node)
        labels = hist.labels - (nodes.labels.cumsum() - nodes.labels).take(hist.node)
        gain = self._gains(nodes, hist.node, rows, labels)
        best_gains = np.zeros(len(pairs))
        np.maximum.at(best_gains, hist.node, gain)
        idx = np.flatnonzero(gain == best_gains.take(hist.node))
        idx = idx[np.diff(hist.node[idx], prepend=-1) > 0]
        mid_bin = (
            hist.grade[idx].astype(np.int64) + hist.grade.take(idx + 1, mode="clip") - 1
        ) // 2
        return np.array(
            [self.binning.first_splits[column] + mid_bin, rows[idx], labels[idx]]
        )

    def _gains(
        self,
        nodes: Nodes,
        node: np.ndarray,
        left_rows: np.ndarray,
        left_labels: np.ndarray,
    ) -> np.ndarray:
        weight = self._weight(nodes.rows, nodes.labels)
        mean = nodes.labels / weight
        return split_gains(
            self._weight(left_rows, left_labels),
            left_labels,
            take_clipped(weight, node),
            take_clipped(mean, node),
        )

    def _weight(self, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return (
            rows + (self.balance - 1) * labels if self.balance else rows.astype(float)
        )

    @cached_property
    def _first_features(self) -> np.ndarray:
        """Each column's start offset in the feature vector, followed by the vector's length."""
        return np.cumsum([0, *[1] * len(self.binning.edges), *self.binning.bundles])

    def _choose_features(self, gains: np.ndarray, path_hash: np.ndarray) -> np.ndarray:
        """Select each node's best feature, breaking ties by the node's random feature order.

        Classifiers consider only the first sqrt(n_features) features, or more if none of those can split.
        """
        sort_keys = self._turns(path_hash)
        if self.balance:
            first_splittable = sort_keys.min(axis=0, where=gains > 0, initial=2**32 - 1)
            gains = gains * (
                sort_keys
                <= np.maximum(_feature_subset_cutoff(sort_keys), first_splittable)
            )
        return _argmax_with_tiebreak(gains, sort_keys)

    def _turns(self, path_hash: np.ndarray) -> np.ndarray:
        return self._factors[:, None] * (path_hash | 1).astype(np.uint32)

    @cached_property
    def _factors(self) -> np.ndarray:
        return (_next_path_hash(np.arange(self._first_features[-1]), 2) | 1).astype(
            np.uint32
        )

    @cached_property
    def _split_factors(self) -> np.ndarray:
        """The hash multiplier of each split's feature."""
        column, low, _ = self.binning.layout
        return self._factors[self._first_features[column] + np.maximum(low, 1) - 1]


def _tallies(
    columns: Iterable[np.ndarray],
    n_grades: list[int],
    node: np.ndarray,
    draws: np.ndarray,
    labels: np.ndarray,
) -> Iterator[Tally]:
    n_nodes = node.max() + 1
    bit_widths = [(n - 1).bit_length() for n in n_grades]
    packed_stats, unpack = _pack_counts_and_labels(draws, draws * labels)
    for bins, bits in zip(columns, bit_widths):
        n_keys = n_nodes << bits
        if n_keys > _MAX_HISTOGRAM_SPARSITY * len(node):
            packed_rows = np.sort(
                (node << 8 | bins) << 32 | draws << _LABEL_BITS | labels
            )
            weights = packed_rows >> _LABEL_BITS & 15
            yield Tally.of(
                packed_rows >> 32,
                weights,
                weights * (packed_rows & (2**_LABEL_BITS - 1)),
            )
            continue
        row_keys = node << bits
        row_keys |= bins
        if n_keys <= len(node):
            sums = np.zeros(n_keys, packed_stats.dtype)
            np.add.at(sums, row_keys, packed_stats)
            sums = sums.take(keys := np.flatnonzero(sums.real > 0))
        else:
            is_occupied = np.zeros(n_keys, bool)
            rank = np.empty(n_keys, np.int32)
            is_occupied[row_keys] = True
            keys = np.flatnonzero(is_occupied)
            rank[keys], sums = np.arange(len(keys), dtype=np.int32), np.zeros(
                len(keys), packed_stats.dtype
            )
            np.add.at(sums, rank.take(row_keys).astype(np.intp), packed_stats)
        yield Tally(
            keys >> bits, keys.astype(np.uint8) & (2**bits - 1), *unpack(sums.cumsum())
        )


def _pack_counts_and_labels(
    rows: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Pack counts and labels so that one addition sums both. Return the packed array and an unpack function.

    Uses integers when both totals fit in one, since they add faster, and falls back to complex numbers otherwise.
    """
    bits = int(rows.sum()).bit_length()
    if bits + int(labels.sum()).bit_length() < 64:
        return labels << bits | rows, lambda sums: (sums & (2**bits - 1), sums >> bits)
    packed = np.empty(len(rows), complex)
    packed.real, packed.imag = rows, labels
    return packed, lambda sums: (sums.real.astype(np.int64), sums.imag.astype(np.int64))


def _feature_subset_cutoff(turns: np.ndarray) -> np.ndarray:
    return np.sort(turns, axis=0)[math.isqrt(len(turns)) - 1]


def _argmax_with_tiebreak(gains: np.ndarray, turns: np.ndarray) -> np.ndarray:
    return (turns * (gains >= gains.max(axis=0) * _GAIN_TIE_RATIO)).argmax(axis=0)


def _build_child_nodes(
    nodes: Nodes, splits: np.ndarray, left_rows: np.ndarray, left_labels: np.ndarray
) -> Nodes:
    is_split = splits != NO_SPLIT
    parents = nodes.only(is_split)
    left_rows = left_rows[is_split]
    left_labels = left_labels[is_split]
    left = Nodes(parents.tree, _next_path_hash(parents.path, 0), left_rows, left_labels)
    right = Nodes(
        parents.tree,
        _next_path_hash(parents.path, 1),
        parents.rows - left_rows,
        parents.labels - left_labels,
    )
    return Nodes(*(np.column_stack(pair).ravel() for pair in zip(left, right)))


def _next_path_hash(path_hash: np.ndarray, seed: int) -> np.ndarray:
    return (vectors.hash_to_uniform(path_hash, seed) * 2**53).astype(np.int64)
