"""Array-based decision trees, and task-local training of subtrees on the rows of one cell."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tamiz.learning import shortlists
from tamiz.learning.bagging import Bagging, Nodes, BootstrapSample
from tamiz.learning.trees import NO_SPLIT, Binning, take_clipped

# Multiple trees share one array, roots first. The right child is at `left + 1`; a leaf's `left` points to itself.
NODE_DTYPE = np.dtype(
    [("left", "<i4"), ("split", "<i4"), ("vote", "<i4"), ("rows", "<i4")]
)


class ForestParams(NamedTuple):
    """Forest hyperparameters: the first `trees` trees, pruned at `depth` and at nodes with under `min_rows` rows."""

    trees: int
    depth: int
    min_rows: int


def build_level(
    nodes: Nodes, splits: np.ndarray, offset: int, bagging: Bagging
) -> np.ndarray:
    """Build the node array for one level, which starts at index `offset` and is followed by its children."""
    level = np.empty(len(splits), NODE_DTYPE)
    parents = np.flatnonzero(splits != NO_SPLIT)
    level["split"], level["vote"], level["rows"] = (
        splits,
        bagging.votes(nodes),
        np.minimum(nodes.rows, 2**31 - 1),
    )
    level["left"] = offset + np.arange(len(splits))
    level["left"][parents] = offset + len(splits) + 2 * np.arange(len(parents))
    return level


def grow(
    bagging: Bagging,
    trees: np.ndarray,
    paths: np.ndarray,
    depth: int,
    ids: np.ndarray,
    binned: np.ndarray,
    y: np.ndarray,
) -> np.ndarray:
    """Grow subtrees from nodes that all share the given rows, until the leaves are pure or `depth` is reached."""
    labels = bagging.whole_labels(y)
    sample_weights = np.array([bagging.draws(tree, ids) for tree in trees])
    node_idx, row_idx = np.nonzero(sample_weights)
    sample = BootstrapSample(
        row_idx, node_idx, sample_weights[node_idx, row_idx], labels.take(row_idx)
    )
    return grow_sample(
        bagging, trees, paths, np.full(len(trees), depth), binned, sample
    )


def grow_sample(
    bagging: Bagging,
    trees: np.ndarray,
    paths: np.ndarray,
    depths: np.ndarray,
    binned: np.ndarray,
    sample: BootstrapSample,
) -> np.ndarray:
    """Grow subtrees from nodes that each have their own bootstrap sample and depth limit."""
    nodes = Nodes(trees, paths, *np.zeros((2, len(trees)), np.int64))
    np.add.at(nodes.rows, sample.node, sample.draws)
    np.add.at(nodes.labels, sample.node, sample.draws * sample.labels)
    if bagging.balance or nodes.rows.max() > shortlists.MOST_ROWS:
        return _grow_from_rows(bagging, nodes, depths, binned, sample)

    upper, nodes, depths, leaf_idx = _grow_from_histograms(
        bagging, nodes, depths, binned, sample
    )
    if not len(small_leaves := np.flatnonzero(nodes.rows <= shortlists.SORTED_ROWS)):
        return upper
    sample_idx, node_idx = _find_rows_in_nodes(small_leaves, leaf_idx, len(upper))
    sample = BootstrapSample(
        sample.row[sample_idx],
        node_idx,
        sample.draws[sample_idx],
        sample.labels[sample_idx],
    )
    lower = _grow_from_rows(
        bagging, nodes.only(small_leaves), depths[small_leaves], binned, sample
    )
    lower["left"] = np.append(
        small_leaves, len(upper) + np.arange(len(lower) - len(small_leaves))
    )[lower["left"]]
    upper[small_leaves] = lower[: len(small_leaves)]
    return np.append(upper, lower[len(small_leaves) :])


def _grow_from_histograms(
    bagging: Bagging,
    nodes: Nodes,
    depths: np.ndarray,
    binned: np.ndarray,
    sample: BootstrapSample,
) -> tuple[np.ndarray, Nodes, np.ndarray, np.ndarray]:
    """Split large regression nodes. Return all nodes, their totals and remaining depths, and each row's leaf.

    Uses histogram subtraction: only the smaller child is aggregated, and its sibling is derived from the parent.
    """
    binning = bagging.binning
    row_bins = binned.T[sample.row]
    packed_labels = shortlists.pack_weighted_labels(sample.draws, sample.labels)
    tree_nodes, node_idx, levels = np.empty(0, NODE_DTYPE), sample.node, []

    def build_histograms(level_idx: np.ndarray) -> np.ndarray:
        sample_idx, local_idx = _find_rows_in_nodes(
            len(tree_nodes) + level_idx, node_idx, len(tree_nodes) + len(depths)
        )
        return binning.tables(
            row_bins.take(sample_idx, axis=0).T,
            local_idx,
            len(level_idx),
            take_clipped(packed_labels, sample_idx),
        )

    order = np.arange(len(depths))
    histograms = build_histograms(order)
    while True:
        levels.append((*nodes, depths))
        is_large = (nodes.rows[order] > shortlists.SORTED_ROWS) & (depths[order] > 0)
        large_idx = np.flatnonzero(is_large)[order[is_large].argsort()]
        splits = np.full(len(depths), NO_SPLIT)
        if len(large_idx):
            large_nodes = nodes.only(order[large_idx])
            histograms = histograms[large_idx]
            best_splits, children = bagging.choose(
                large_nodes,
                shortlists.candidates_from_histograms(
                    binning, histograms, large_nodes.rows, large_nodes.labels
                ),
            )
            splits[order[large_idx]] = best_splits
        tree_nodes = np.append(
            tree_nodes, build_level(nodes, splits, len(tree_nodes), bagging)
        )
        if (splits == NO_SPLIT).all():
            *totals, depths = map(np.concatenate, zip(*levels))
            return tree_nodes, Nodes(*totals), depths, node_idx

        left, row_splits = (
            take_clipped(tree_nodes[field].astype(np.intp), node_idx)
            for field in ("left", "split")
        )
        node_idx = left + binning.goes_right(row_splits, binned, sample.row)
        nodes, depths = children, depths[splits != NO_SPLIT].repeat(2) - 1
        smaller_idx = np.arange(0, len(depths), 2) + (
            nodes.rows[1::2] < nodes.rows[::2]
        )
        order = np.append(smaller_idx, smaller_idx ^ 1)
        smaller_histograms = build_histograms(smaller_idx)
        histograms = np.vstack(
            [
                smaller_histograms,
                histograms[best_splits != NO_SPLIT] - smaller_histograms,
            ]
        )


def _find_rows_in_nodes(
    target_nodes: np.ndarray, node_idx: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the rows assigned to a target node, and that node's position in `target_nodes`."""
    positions = np.full(n_nodes, -1)
    positions[target_nodes] = np.arange(len(target_nodes))
    sample_idx = np.flatnonzero(take_clipped(positions >= 0, node_idx))
    return sample_idx, take_clipped(positions, take_clipped(node_idx, sample_idx))


def _grow_from_rows(
    bagging: Bagging,
    nodes: Nodes,
    depths: np.ndarray,
    binned: np.ndarray,
    sample: BootstrapSample,
) -> np.ndarray:
    (row_idx, node_idx, weights, labels), split_nodes, levels = (
        sample,
        bagging.splitter(binned),
        [],
    )
    while n_nodes := len(nodes.rows):
        reference_labels = np.zeros(n_nodes, np.int64)
        can_split = np.zeros(n_nodes, bool)
        reference_labels[node_idx] = labels
        can_split[
            take_clipped(
                node_idx,
                np.flatnonzero(labels != take_clipped(reference_labels, node_idx)),
            )
        ] = True
        can_split &= depths > len(levels)
        active_idx = np.flatnonzero(take_clipped(can_split, node_idx))
        node_idx = take_clipped(
            (can_split.cumsum() - 1).astype(np.min_scalar_type(can_split.sum())),
            take_clipped(node_idx, active_idx),
        )
        order = node_idx.argsort(kind="stable")
        active_idx, node_idx = take_clipped(active_idx, order), take_clipped(
            node_idx, order
        ).astype(np.intp)
        row_idx, weights, labels = (
            take_clipped(values, active_idx) for values in (row_idx, weights, labels)
        )

        splits = np.full(n_nodes, NO_SPLIT)
        children = nodes.only(slice(0))
        splittable_idx = np.flatnonzero(can_split)
        if len(active_idx):
            best_splits, children = split_nodes(
                nodes.only(splittable_idx),
                BootstrapSample(row_idx, node_idx, weights, labels),
            )
            splits[splittable_idx], row_splits = best_splits, take_clipped(
                best_splits, node_idx
            )
            node_idx = take_clipped(
                2 * (best_splits != NO_SPLIT).cumsum() - 2, node_idx
            ) + bagging.binning.goes_right(row_splits, binned, row_idx)
            if len(children.rows) < 2 * len(best_splits):
                row_idx, node_idx, weights, labels = (
                    values[row_splits != NO_SPLIT]
                    for values in (row_idx, node_idx, weights, labels)
                )
        levels.append(build_level(nodes, splits, sum(map(len, levels)), bagging))
        nodes = children
        depths = depths.compress(splits != NO_SPLIT).repeat(2)
    return np.concatenate(levels)


def traverse_levels(
    nodes: np.ndarray,
    roots: np.ndarray,
    binning: Binning,
    binned: np.ndarray,
    min_rows: int = 0,
):
    """Yield each row's node index at successive levels, with shape (n_roots, n_rows). The generator is infinite."""
    is_pruned = nodes["rows"] < min_rows
    left = np.where(is_pruned, np.arange(len(nodes)), nodes["left"])
    splits = np.where(is_pruned, NO_SPLIT, nodes["split"])
    node_idx = np.repeat(roots, binned.shape[1])
    row_idx = np.tile(np.arange(binned.shape[1]), len(roots))
    splits, has_splits = splits.astype(np.intp), True
    while True:
        yield node_idx.reshape(len(roots), -1)
        if has_splits := has_splits and (row_splits := splits.take(node_idx)).any():
            node_idx = left.take(node_idx) + binning.goes_right(
                row_splits, binned, row_idx
            )


def sum_votes(
    nodes: np.ndarray,
    roots: np.ndarray,
    trees: np.ndarray,
    settings: Sequence[ForestParams],
    binning: Binning,
    binned: np.ndarray,
) -> np.ndarray:
    """Sum the votes of the subtrees at `roots` for each setting and row. A negative depth contributes no votes."""
    totals = np.zeros((len(settings), binned.shape[1]), np.int64)
    votes = nodes["vote"].astype(np.int64)
    for min_rows in {setting.min_rows for setting in settings}:
        depths = range(max(setting.depth for setting in settings) + 1)
        for depth, node_idx in zip(
            depths, traverse_levels(nodes, roots, binning, binned, min_rows)
        ):
            for total, setting in zip(totals, settings):
                if (setting.depth, setting.min_rows) == (depth, min_rows):
                    total += votes.take(node_idx[trees < setting.trees]).sum(axis=0)
    return totals


def votes_by_pruning_limits(
    nodes: np.ndarray,
    roots: np.ndarray,
    root_depths: np.ndarray,
    row_idx: np.ndarray,
    settings: Sequence[ForestParams],
    binning: Binning,
    binned: np.ndarray,
) -> dict[tuple[int, int], np.ndarray]:
    """Compute each row's vote for every (`depth`, `min_rows`) combination in a single traversal from its root.

    A root deeper than the depth limit votes 0.
    """
    left = nodes["left"].astype(np.intp)
    splits = nodes["split"].astype(np.intp)
    votes = {}
    pruned_votes = {
        min_rows: _pruned_votes(nodes, min_rows)
        for min_rows in {setting.min_rows for setting in settings}
    }
    node_idx, prev_depth = roots.astype(np.intp), 0
    for depth in sorted({setting.depth for setting in settings}):
        steps = depth - np.maximum(root_depths, prev_depth)
        prev_depth = depth
        active_idx = np.flatnonzero(steps > 0)
        for step in range(1, steps.max() + 1):
            parents = node_idx.take(active_idx)
            node_idx[active_idx] = children = left.take(parents) + binning.goes_right(
                splits.take(parents), binned, row_idx.take(active_idx)
            )
            if not len(
                active_idx := active_idx.compress(
                    (children != parents) & (steps.take(active_idx) > step)
                )
            ):
                break
        votes |= {
            (depth, min_rows): node_votes.take(node_idx) * (root_depths <= depth)
            for min_rows, node_votes in pruned_votes.items()
        }
    return votes


def _pruned_votes(nodes: np.ndarray, min_rows: int) -> np.ndarray:
    """Return each node's vote, or that of its highest ancestor with fewer than `min_rows` rows if there is one."""
    votes = nodes["vote"].copy()
    pruned_idx = np.flatnonzero(
        (nodes["rows"] < min_rows) & (nodes["split"] != NO_SPLIT)
    )
    children = nodes["left"][pruned_idx] + np.arange(2)[:, None]
    while (votes[children] != votes[pruned_idx]).any():
        votes[children] = votes[pruned_idx]
    return votes
