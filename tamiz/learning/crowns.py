"""Grow the top levels of a random forest's trees from histograms aggregated over all rows, without replicating rows."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np

from tamiz.learning import subtrees, trees
from tamiz.learning.bagging import Bagging, Nodes, Tally
from tamiz.learning.subtrees import NODE_DTYPE
from tamiz.learning.trees import take_clipped
from tamiz.operators.blocks import Block, Blocks
from tamiz.runtime import tune_worker

# Binned rows are small, so a task aggregates this many blocks per batch.
_BLOCKS_PER_BATCH = 8

# A tree's nodes are aggregated and split in groups of this size.
_NODES_PER_GROUP = 256

# Approximate limit on histogram entries per pass. A task holds them all in memory, so larger levels take several passes.
PASS_ENTRIES = 2_000_000


@dataclass(frozen=True)
class Crowns:
    """The top levels of a batch of one fold's trees, with target `depth`. `packed` starts with the roots of `trees`.

    `buds` lists the roots of the subtrees that are grown separately, as rows of (node, tree, path, depth, row count).
    Their votes are 0, because the subtrees supply those predictions.
    """

    trees: np.ndarray
    depth: int
    packed: np.ndarray
    buds: np.ndarray

    @property
    def nodes(self) -> np.ndarray:
        return self.packed.view(NODE_DTYPE)

    def leaves(self, root: int, bagging: Bagging, binned: np.ndarray) -> np.ndarray:
        """Return the leaf that each row reaches from `root`."""
        leaf_ids = np.empty(binned.shape[1], np.intp)
        for leaf, row in self.rows_by_leaf(
            root, bagging, binned, np.arange(len(leaf_ids))
        ):
            leaf_ids[row] = leaf
        return leaf_ids

    def rows_by_leaf(
        self,
        root: int,
        bagging: Bagging,
        binned: np.ndarray,
        row: np.ndarray,
        node_mask: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf, row indices) for each leaf the given rows reach from `root`. `node_mask` limits the traversal."""
        (column, low, span), stack = bagging.binning.layout, (
            [(root, row)] if len(row) else []
        )
        left_children = self.nodes["left"]
        splits = self.nodes["split"]
        while stack:
            node, row = stack.pop()
            if (split := splits[node]) == trees.NO_SPLIT:
                yield node, row
                continue
            goes_right = (
                take_clipped(binned[column[split]], row) - low[split] > span[split]
            )
            for child, row_mask in enumerate(
                [~goes_right, goes_right], left_children[node]
            ):
                if (node_mask is None or node_mask[child]) and len(
                    idx := np.flatnonzero(row_mask)
                ):
                    stack.append((child, take_clipped(row, idx)))

    def leading_to(self, leaves: np.ndarray) -> np.ndarray:
        """Return a node mask that selects the given leaves and their ancestors."""
        mask = np.zeros(len(self.nodes), bool)
        parents = np.flatnonzero(self.nodes["split"] != trees.NO_SPLIT)
        mask[leaves], left_children = True, self.nodes["left"][parents]
        for _ in range(self.depth):
            mask[parents] = mask[left_children] | mask[left_children + 1]
        return mask


def flatten_node_rows(
    rows_by_node: dict[int, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a node-to-rows mapping into parallel arrays of node and row indices."""
    return np.repeat(
        [*rows_by_node], [*map(len, rows_by_node.values())]
    ), np.concatenate([*rows_by_node.values()])


def grow_top_trees(
    blocks: Blocks,
    baggings: list[Bagging],
    tree_ids: np.ndarray,
    depth: int,
    max_rows: float,
) -> list[Crowns]:
    """Grow the given trees level by level for all folds, deferring nodes with at most `max_rows` rows to subtrees."""

    def compute_root_totals(block: Block) -> dict:
        bagging = baggings[block.fold]
        row_stats = np.stack(
            [np.ones(len(block.ids), np.int64), bagging.whole_labels(block.y)]
        )
        return {
            block.fold: np.array(
                [row_stats @ bagging.draws(tree, block.ids) for tree in tree_ids]
            )
        }

    totals = blocks.reduce(compute_root_totals)
    frontiers = [
        bagging.roots(tree_ids, *totals[fold].T)
        for fold, bagging in enumerate(baggings)
    ]
    tree_nodes = [np.empty(0, NODE_DTYPE) for _ in baggings]
    subtree_roots = [[] for _ in baggings]
    for level in range(depth + 1):
        builders = []
        for fold, (bagging, nodes) in enumerate(zip(baggings, frontiers)):
            can_split = (nodes.rows > 1) & (level < depth)
            deferred = can_split & (nodes.rows <= max_rows)
            ids = len(tree_nodes[fold]) + np.arange(len(nodes.rows))
            subtree_roots[fold].append(
                np.column_stack(
                    [ids, nodes.tree, nodes.path, 0 * ids + level, nodes.rows]
                )[deferred]
            )
            leaves = subtrees.build_level(
                nodes, np.full(len(ids), trees.NO_SPLIT), len(tree_nodes[fold]), bagging
            )
            current = Crowns(
                tree_ids,
                depth,
                np.append(tree_nodes[fold], leaves).view(np.int32),
                np.empty((0, 5), np.int64),
            )
            builders.append(
                _TopTreeBuilder(
                    bagging,
                    current,
                    ids[can_split & ~deferred],
                    nodes.only(can_split & ~deferred),
                )
            )

        best_splits = _split_level(blocks, builders)
        for fold, (builder, nodes) in enumerate(zip(builders, frontiers)):
            splits = np.full(len(nodes.rows), trees.NO_SPLIT)
            children = [nodes.only(slice(0))]
            for group, group_slice in enumerate(builder.groups()):
                splits[builder.places[group_slice] - len(tree_nodes[fold])] = (
                    best_splits[fold, group][0]
                )
                children.append(best_splits[fold, group][1])
            tree_nodes[fold] = np.append(
                tree_nodes[fold],
                subtrees.build_level(
                    nodes, splits, len(tree_nodes[fold]), builder.bagging
                ),
            )
            frontiers[fold] = Nodes(*map(np.concatenate, zip(*children)))

    top_trees = [
        Crowns(tree_ids, depth, nodes.view(np.int32), np.vstack(roots))
        for nodes, roots in zip(tree_nodes, subtree_roots)
    ]
    for fold_trees in top_trees:
        fold_trees.nodes["vote"][fold_trees.buds[:, 0]] = 0
    return top_trees


@dataclass(frozen=True)
class _TopTreeBuilder:
    """One fold's partial top trees, with the indices (`places`) and totals of the leaves to split, ordered by tree."""

    bagging: Bagging
    crowns: Crowns
    places: np.ndarray
    nodes: Nodes

    def groups(self) -> list[slice]:
        offset_in_tree = np.arange(len(self.places)) - self.nodes.tree.searchsorted(
            self.nodes.tree
        )
        starts = np.flatnonzero(offset_in_tree % _NODES_PER_GROUP == 0).tolist()
        return list(map(slice, starts, [*starts[1:], len(self.places)]))

    def tallies(self, block: Block, wanted: slice) -> Iterator[tuple[int, list[Tally]]]:
        """Yield the histograms for each group of `wanted` leaves that contains rows from the block."""
        starts = [group_slice.start for group_slice in self.groups()]
        labels = self.bagging.whole_labels(block.y)
        frontier_idx = np.full(len(self.crowns.nodes), -1)
        node_mask = self.crowns.leading_to(self.places[wanted])
        frontier_idx[self.places[wanted]] = np.arange(len(self.places))[wanted]
        for root in np.flatnonzero(np.isin(self.crowns.trees, self.nodes.tree[wanted])):
            sample_weights = self.bagging.draws(self.crowns.trees[root], block.ids)
            groups = defaultdict(dict)
            in_bag_rows = np.flatnonzero(sample_weights > 0)
            for leaf, row in self.crowns.rows_by_leaf(
                root, self.bagging, block.x, in_bag_rows, node_mask
            ):
                groups[bisect_right(starts, frontier_idx[leaf]) - 1][
                    frontier_idx[leaf]
                ] = row
            for group, rows_by_node in groups.items():
                node, row = flatten_node_rows(rows_by_node)
                weights_and_labels = take_clipped(sample_weights, row), take_clipped(
                    labels, row
                )
                yield group, list(
                    self.bagging.tallies(
                        block.x, row, node - starts[group], *weights_and_labels
                    )
                )


def _split_level(
    blocks: Blocks, growing: list[_TopTreeBuilder]
) -> dict[tuple[int, int], tuple[np.ndarray, Nodes]]:
    """Return the splits and child nodes of every node group in the current level, keyed by (fold, group)."""
    passes, n_entries = defaultdict(dict), 0
    for fold, builder in enumerate(growing):
        for group_slice in builder.groups():
            slices = passes[n_entries // PASS_ENTRIES]
            slices[fold] = slice(slices.get(fold, group_slice).start, group_slice.stop)
            n_entries += (group_slice.stop - group_slice.start) * sum(
                builder.bagging.binning.n_grades
            )
    return {
        key: result
        for slices in passes.values()
        for key, result in _split_some(blocks, growing, slices).items()
    }


def _split_some(
    blocks: Blocks, growing: list[_TopTreeBuilder], wanted: dict[int, slice]
) -> dict:
    """Split the leaves that `wanted` selects for each fold, in a single pass over the blocks."""
    groups = [builder.groups() for builder in growing]

    def build_histograms(partition: Iterator[Block]) -> Iterator[tuple]:
        tune_worker()
        sorted_blocks = sorted(
            (block for block in partition if block.fold in wanted),
            key=lambda block: block.fold,
        )
        for fold, fold_blocks in groupby(sorted_blocks, key=lambda block: block.fold):
            for batch in batched(fold_blocks, _BLOCKS_PER_BATCH):
                for group, histograms in growing[fold].tallies(
                    trees.concat_blocks(batch), wanted[fold]
                ):
                    yield (fold, group), histograms

    def split_group(entry: tuple) -> tuple:
        (fold, group), histograms = entry
        return (fold, group), growing[fold].bagging.split(
            growing[fold].nodes.only(groups[fold][group]), histograms
        )

    parallelism = blocks.rdd.context.defaultParallelism
    histograms_rdd = blocks.rdd.mapPartitions(build_histograms).reduceByKey(
        lambda acc, x: list(map(Tally.merged, acc, x)),
        min(parallelism, sum(map(len, groups))),
    )
    return histograms_rdd.map(split_group).collectAsMap()
