"""Random forests (Breiman, 2001) of independent trees, with each split chosen from all of its node's rows.

A deep forest is larger than its training data and doesn't fit on one machine, so it is stored as a table (Gieseke
and Igel, 2018). The upper levels of each tree (its top tree) partition the rows into cells of bounded size. Tasks
grow the subtrees of each cell, and rows are routed to their cells for prediction. Whether a node is split in a top
tree or in a cell only affects performance: `bagging` gives it the same split either way.

Every tree partitions the rows differently, so they aren't shuffled individually. They are binned once and packed
into blocks, and each shuffle record holds all rows going from one block to one cell. Votes are shuffled back to
the blocks in the same way.

Only the largest and deepest forest in a parameter grid is trained. The others are pruned versions of its first trees.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tamiz.functions import vectors
from tamiz.learning import subtrees, trees
from tamiz.learning.bagging import Bagging, BootstrapSample
from tamiz.learning.crowns import Crowns, flatten_node_rows, grow_top_trees
from tamiz.learning.design import Design, append_predictions
from tamiz.learning.subtrees import ForestParams
from tamiz.operators.blocks import Block, to_blocks
from tamiz.operators.cells import apply_to_cells, cogroup_cells
from tamiz.runtime import materialize, stage, task_count, union_all

UNLIMITED_DEPTH = 30

# Maximum number of rows from which a single task grows a subtree.
CELL_ROWS = 50_000

# Trees up to this depth are small enough to grow entirely as top trees, which avoids shuffling rows to cells.
TOP_TREE_DEPTH = 10

# Trees are grown in batches that route each row to at most this many cells, which bounds the shuffle size.
WAVE_CELLS = 32

# All tree roots hold the same rows, so when those fit in a cell, this many roots share one copy of them.
_ROOTS_PER_CELL = 25

# A task processes trees in groups totalling about this many rows, to make good use of the CPU cache.
_ROWS_PER_BATCH = 100_000

# Approximate maximum number of rows per task, across all the cells that it processes sequentially.
_ROWS_PER_TASK = 800_000

# Minimum number of rows to predict that justifies a separate task in every tree batch.
_MIN_PROBE_ROWS = 2000

_PACKED_BLOCK_SCHEMA = "fold bigint, n_rows bigint, block binary"
_SUBTREE_SCHEMA = "cell bigint, buds array<bigint>, nodes binary"
_VOTE_SCHEMA = "cell bigint, votes binary"


@dataclass(frozen=True)
class Wave:
    """A batch of trees for every fold, with their subtree roots (`buds`) assigned to cells.

    Cell IDs are unique across folds. A cell holds either `buds_per_cell` tree roots, or subtrees of a single tree
    until their row count exceeds `shared_rows`.
    """

    baggings: list[Bagging]
    crowns: list[Crowns]
    buds_per_cell: int
    shared_rows: int = 0

    @cached_property
    def _cells(self) -> list[np.ndarray]:
        """The cell ID of each subtree, per fold."""
        cells, offset = [], 0
        for top_trees in self.crowns:
            group_keys = np.arange(len(top_trees.buds)) // self.buds_per_cell
            row_counts = top_trees.buds[:, 4]
            for tree_id, subtree_ids in (
                vectors.positions_by_value(top_trees.buds[:, 1])
                if self.shared_rows
                else ()
            ):
                group_keys[subtree_ids] = (
                    tree_id << 32
                    | (row_counts[subtree_ids].cumsum() - row_counts[subtree_ids])
                    // self.shared_rows
                )
            unique_keys, inverse = np.unique(group_keys, return_inverse=True)
            cells.append(offset + inverse)
            offset += len(unique_keys)
        return cells

    @property
    def bud_rows(self) -> int:
        return sum(int(top_trees.buds[:, 4].sum()) for top_trees in self.crowns)

    def n_tasks(self, spark: SparkSession) -> int:
        """Return the number of tasks for this batch. Small cells share a task."""
        n_cells = len(np.unique(np.concatenate(self._cells)))
        return min(
            n_cells, task_count(spark, self.bud_rows, _ROWS_PER_BATCH, _ROWS_PER_TASK)
        )

    def route(self, blocks_df: DataFrame, drawn_only: bool = False) -> DataFrame:
        """Return one record per block `id` and destination `cell`, with its `n_rows` rows serialized in `rows`."""

        def route_batches(batches):
            for batch in batches:
                for block_id, packed in zip(batch["id"].to_pylist(), batch["block"]):
                    block = pickle.loads(packed.as_buffer())
                    if payloads := list(self._pieces(block, drawn_only)):
                        records = [
                            (
                                block.fold,
                                block_id,
                                cell,
                                len(payload[1]),
                                pickle.dumps(payload),
                            )
                            for cell, payload in payloads
                        ]
                        yield pa.record_batch(
                            list(zip(*records)),
                            ["fold", "id", "cell", "n_rows", "rows"],
                        )

        schema = "fold bigint, id bigint, cell bigint, n_rows bigint, rows binary"
        return vectors.map_batches(blocks_df, route_batches, schema)

    def _pieces(self, block: Block, drawn_only: bool) -> Iterator[tuple[int, tuple]]:
        """Yield each cell ID with its rows' binned features and the other arrays needed for training or prediction."""
        bagging = self.baggings[block.fold]
        top_trees = self.crowns[block.fold]
        cells = self._cells[block.fold]
        all_idx = np.arange(len(block.ids))
        if self.buds_per_cell > 1:
            row_data = (
                (block.ids, block.y)
                if drawn_only
                else (_downcast_counts(0 * all_idx), _downcast_counts(all_idx))
            )
            yield from (
                (cell, (block.x, *row_data)) for cell in np.unique(cells).tolist()
            )
            return
        labels = _downcast_counts(bagging.whole_labels(block.y)) if drawn_only else None
        subtree_by_node = np.full(len(top_trees.nodes), -1)
        subtree_by_node[top_trees.buds[:, 0]] = np.arange(len(top_trees.buds))
        for root in np.flatnonzero(np.isin(top_trees.trees, top_trees.buds[:, 1])):
            selected_idx, row_data, rows_by_cell = (
                all_idx,
                (all_idx,),
                defaultdict(dict),
            )
            if drawn_only:
                weights = bagging.draws(top_trees.trees[root], block.ids)
                selected_idx, row_data = np.flatnonzero(weights > 0), (weights, labels)
            for leaf, row_idx in top_trees.rows_by_leaf(
                root, bagging, block.x, selected_idx
            ):
                if (subtree_idx := subtree_by_node[leaf]) >= 0:
                    rows_by_cell[int(cells[subtree_idx])][subtree_idx] = row_idx
            for cell, rows_by_subtree in rows_by_cell.items():
                subtree_idx, row_idx = flatten_node_rows(rows_by_subtree)
                yield cell, (
                    block.x.take(row_idx, axis=1),
                    _downcast_counts(subtree_idx),
                    *(_downcast_counts(values.take(row_idx)) for values in row_data),
                )

    def grow(self, routed: pa.Table) -> pa.Table:
        """Grow a cell's subtrees from the training rows routed to it."""
        fold = routed["fold"][0].as_py()
        cell = routed["cell"][0].as_py()
        bagging = self.baggings[fold]
        top_trees = self.crowns[fold]
        subtree_ids = np.flatnonzero(self._cells[fold] == cell)
        (binned, *row_data), records = _unpack_routed_rows(routed), []
        if self.buds_per_cell > 1:
            for chunk in np.array_split(
                subtree_ids,
                min(
                    len(subtree_ids),
                    math.ceil(len(subtree_ids) * binned.shape[1] / _ROWS_PER_BATCH),
                ),
            ):
                _, tree_ids, paths, _, _ = top_trees.buds[chunk].T
                nodes = subtrees.grow(
                    bagging,
                    tree_ids,
                    paths,
                    top_trees.depth,
                    row_data[0],
                    binned,
                    row_data[1],
                )
                records.append((cell, chunk, nodes.tobytes()))
        else:
            _, tree_ids, paths, depths, _ = top_trees.buds[subtree_ids].T
            subtree_idx, weights, labels = (
                values.astype(np.int64) for values in row_data
            )
            sample = BootstrapSample(
                np.arange(len(subtree_idx)),
                subtree_ids.searchsorted(subtree_idx),
                weights,
                labels,
            )
            nodes = subtrees.grow_sample(
                bagging, tree_ids, paths, top_trees.depth - depths, binned, sample
            )
            records.append((cell, subtree_ids, nodes.tobytes()))
        return pa.table(list(zip(*records)), names=["cell", "buds", "nodes"])

    def crown_votes(
        self, settings: Sequence[ForestParams], fold: int, binned: np.ndarray
    ) -> np.ndarray:
        """Sum the votes per setting and row over the trees in which the row doesn't reach a subtree."""
        top_trees = self.crowns[fold]
        binning = self.baggings[fold].binning
        n_chunks = min(
            len(top_trees.trees),
            math.ceil(len(top_trees.trees) * binned.shape[1] / _ROWS_PER_BATCH),
        )
        return sum(
            subtrees.sum_votes(
                top_trees.nodes,
                roots,
                top_trees.trees[roots],
                settings,
                binning,
                binned,
            )
            for roots in np.array_split(np.arange(len(top_trees.trees)), n_chunks)
        )

    def cell_votes(
        self,
        settings: Sequence[ForestParams],
        subtree_table: pa.Table,
        routed: pa.Table,
    ) -> pa.Table:
        """Return the `votes` of a cell's subtrees for the routed rows, with the source block ID as the `cell` key."""
        fold, (binned, subtree_idx, positions) = routed["fold"][
            0
        ].as_py(), _unpack_routed_rows(routed)
        binning = self.baggings[fold].binning
        totals = np.zeros((len(settings), len(positions)), np.int64)
        for subtree_ids, packed in zip(
            subtree_table["buds"].to_pylist(), subtree_table["nodes"]
        ):
            _, tree_ids, _, depths, _ = self.crowns[fold].buds[subtree_ids].T
            if self.buds_per_cell > 1:
                roots, row_idx = np.indices((len(subtree_ids), len(positions))).reshape(
                    2, -1
                )
            else:
                roots = np.searchsorted(subtree_ids, subtree_idx)
                row_idx = np.arange(len(positions))
                tree_ids = tree_ids[:1]
            nodes = np.frombuffer(packed.as_buffer(), subtrees.NODE_DTYPE)
            votes = subtrees.votes_by_pruning_limits(
                nodes, roots, depths.take(roots), row_idx, settings, binning, binned
            )
            for total, (n_trees, depth, min_rows) in zip(totals, settings):
                total += (
                    votes[depth, min_rows]
                    .reshape(len(tree_ids), -1)[tree_ids < n_trees]
                    .sum(axis=0)
                )
        offsets = routed["n_rows"].to_numpy().cumsum()[:-1]
        packed_votes = map(
            _pack_votes, np.split(positions, offsets), np.split(totals, offsets, axis=1)
        )
        return pa.table({"cell": routed["id"], "votes": list(packed_votes)})


@dataclass(frozen=True)
class ForestFit:
    """Fitted random forests. `cells` stores the `nodes` of the subtrees listed in `buds`, by `wave` and `cell`.

    A forest that predicts only once, as in cross-validation, is never stored or shuffled. It keeps the packed
    `training` blocks instead, and each subtree is grown in the task that computes its votes.
    """

    waves: list[Wave]
    settings: list[tuple[int, int, int]]
    cells: DataFrame | None = None
    training: DataFrame | None = None

    def predict(self, rows: DataFrame) -> DataFrame:
        tree_batches = self.waves
        settings = [ForestParams(*setting) for setting in self.settings]
        baggings = tree_batches[0].baggings
        n_trees = np.array([setting.trees for setting in settings])

        def sum_top_tree_votes(fold: int, binned: np.ndarray) -> np.ndarray:
            return sum(
                tree_batch.crown_votes(settings, fold, binned)
                for tree_batch in tree_batches
            )

        def average_votes(fold: int, totals: np.ndarray) -> np.ndarray:
            return baggings[fold].prediction(totals.T, n_trees)

        if not any(tree_batch.bud_rows for tree_batch in tree_batches):
            return append_predictions(
                rows,
                lambda fold, x: average_votes(
                    fold, sum_top_tree_votes(fold, baggings[fold].binning(x))
                ),
            )

        def merge_votes(vote_table: pa.Table) -> pa.Table:
            totals = _sum_packed_votes(vote_table, len(settings))
            return pa.table(
                {
                    "cell": vote_table["cell"][:1],
                    "votes": [_pack_votes(np.arange(len(totals.T)), totals)],
                }
            )

        def predict_block(vote_table: pa.Table, block_table: pa.Table) -> pa.Table:
            block = pickle.loads(block_table["block"][0].as_buffer())
            subtree_votes = _sum_packed_votes(vote_table, len(settings))
            totals = sum_top_tree_votes(block.fold, block.x)
            totals[:, : len(subtree_votes.T)] += subtree_votes
            predictions = vectors.to_column(average_votes(block.fold, totals))
            return pa.table(
                {
                    "fold": np.full(len(block.ids), block.fold),
                    "id": block.ids,
                    "predictions": predictions,
                }
            )

        blocks_df, schema, vote_dfs = (
            _build_packed_blocks(rows.select("fold", "id", "x"), baggings),
            StructType.fromDDL(_VOTE_SCHEMA),
            [],
        )
        fold_sizes = [
            n_rows for _, n_rows in blocks_df.groupBy("fold").sum("n_rows").collect()
        ]
        n_tasks = task_count(
            rows.sparkSession, sum(fold_sizes), _MIN_PROBE_ROWS, _ROWS_PER_BATCH
        )
        blocks_df, max_fold_rows = blocks_df.coalesce(n_tasks), max(
            fold_sizes, default=0
        )
        for batch_idx, tree_batch in enumerate(tree_batches):
            if tree_batch.bud_rows:
                batch_votes_df = self._ask_cells(
                    batch_idx, settings, blocks_df, max_fold_rows
                )
                vote_dfs = [
                    materialize(
                        apply_to_cells(
                            union_all([*vote_dfs, batch_votes_df]),
                            merge_votes,
                            schema,
                            n_tasks,
                        )
                    )
                ]
        schema = vectors.extend_schema(
            rows.select("fold", "id"), "predictions array<double>"
        )
        predictions_df = cogroup_cells(
            *vote_dfs,
            blocks_df.selectExpr("*", "id AS cell"),
            predict_block,
            schema,
            n_tasks,
            1,
        )
        return rows.drop("x").hint("merge").join(predictions_df, ["fold", "id"])

    def _ask_cells(
        self,
        number: int,
        settings: list[ForestParams],
        blocks_df: DataFrame,
        max_fold_rows: int,
    ) -> DataFrame:
        tree_batch = self.waves[number]
        is_stored = self.training is None
        cells_df = (
            self.cells.where(f"wave = {number}")
            if is_stored
            else tree_batch.route(self.training, drawn_only=True)
        )

        def compute_votes(cell_table: pa.Table, routed: pa.Table) -> pa.Table:
            return tree_batch.cell_votes(
                settings,
                cell_table if is_stored else tree_batch.grow(cell_table),
                routed,
            )

        schema = StructType.fromDDL(_VOTE_SCHEMA)
        n_tasks = tree_batch.n_tasks(blocks_df.sparkSession)
        return cogroup_cells(
            cells_df,
            tree_batch.route(blocks_df),
            compute_votes,
            schema,
            n_tasks,
            max_fold_rows,
            party="n_rows",
        )


def fit_forest(design: Design, settings: Sequence[dict]) -> ForestFit:
    """Fit a random forest for each setting of `trees`, `depth` and `min_rows`.

    `min_rows` is the minimum number of sampled rows required to split a node.
    A depth of None or 0 means `UNLIMITED_DEPTH`.
    """
    params = [
        ForestParams(
            setting["trees"],
            setting["depth"] or UNLIMITED_DEPTH,
            setting.get("min_rows", 2),
        )
        for setting in settings
    ]
    n_trees, depth, min_rows = map(max, zip(*params))
    if max(fold.n_rows for fold in design.folds) <= CELL_ROWS:
        max_subtree_rows, subtrees_per_cell, trees_per_batch = (
            math.inf,
            _ROOTS_PER_CELL,
            WAVE_CELLS * _ROOTS_PER_CELL,
        )
    elif depth <= TOP_TREE_DEPTH:
        max_subtree_rows, subtrees_per_cell, trees_per_batch = 0, 1, n_trees
    else:
        max_subtree_rows, subtrees_per_cell, trees_per_batch = (
            max(CELL_ROWS, min_rows),
            1,
            WAVE_CELLS,
        )

    baggings = Bagging.of(design)
    shared_rows = 2 * CELL_ROWS if subtrees_per_cell == 1 else 0
    with trees.bin_blocks(
        design, [bagging.binning for bagging in baggings]
    ).gathered() as blocks:
        tree_batches = [
            Wave(
                baggings,
                grow_top_trees(blocks, baggings, tree_ids, depth, max_subtree_rows),
                subtrees_per_cell,
                shared_rows,
            )
            for tree_ids in np.split(
                np.arange(n_trees), range(trees_per_batch, n_trees, trees_per_batch)
            )
        ]
        if not any(tree_batch.bud_rows for tree_batch in tree_batches):
            return ForestFit(tree_batches, params)
        blocks_df = _assign_block_ids(
            design.rows.sparkSession.createDataFrame(
                blocks.rdd.map(_pack_block), _PACKED_BLOCK_SCHEMA
            )
        )
    if len(design.folds) > 1:
        return ForestFit(tree_batches, params, training=blocks_df)

    def grow_subtrees(number: int, tree_batch: Wave) -> DataFrame:
        routed_df = tree_batch.route(blocks_df, drawn_only=True)
        n_tasks = tree_batch.n_tasks(blocks_df.sparkSession)
        cells_df = apply_to_cells(
            routed_df, tree_batch.grow, StructType.fromDDL(_SUBTREE_SCHEMA), n_tasks
        )
        return stage(cells_df).selectExpr(f"{number} AS wave", "*")

    return ForestFit(
        tree_batches,
        params,
        cells=union_all(grow_subtrees(*entry) for entry in enumerate(tree_batches)),
    )


def _build_packed_blocks(rows: DataFrame, baggings: list[Bagging]) -> DataFrame:
    """Bin the rows and pack them into serialized blocks, each with its `fold`, `n_rows` and an `id`."""

    def pack_batches(batches):
        for block in to_blocks(batches):
            record = _pack_block(
                block._replace(x=baggings[block.fold].binning(block.x))
            )
            yield pa.record_batch(
                [[value] for value in record], ["fold", "n_rows", "block"]
            )

    return _assign_block_ids(
        vectors.map_batches(rows, pack_batches, _PACKED_BLOCK_SCHEMA)
    )


def _pack_block(block: Block) -> tuple[int, int, bytes]:
    return block.fold, len(block.ids), pickle.dumps(block)


def _assign_block_ids(blocks_df: DataFrame) -> DataFrame:
    return materialize(
        blocks_df.selectExpr(
            "*", "shiftrightunsigned(xxhash64(monotonically_increasing_id()), 1) AS id"
        )
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()), copy=False)


def _unpack_routed_rows(routed: pa.Table) -> list[np.ndarray]:
    payloads = (pickle.loads(packed.as_buffer()) for packed in routed["rows"])
    return [np.concatenate(arrays, axis=-1) for arrays in zip(*payloads)]


def _pack_votes(places: np.ndarray, votes: np.ndarray) -> bytes:
    """Serialize each setting's votes for the given row positions in a block, deduplicating identical vote arrays."""
    unique_votes = {}
    votes_by_setting = {
        i: unique_votes.setdefault(values.tobytes(), values)
        for i, values in enumerate(_downcast_counts(votes))
        if values.any()
    }
    return pickle.dumps((_downcast_counts(places), votes_by_setting))


def _sum_packed_votes(vote_table: pa.Table, n_settings: int) -> np.ndarray:
    """Sum a block's packed `votes` per setting and row, up to the last row that has votes."""
    payloads = [pickle.loads(packed.as_buffer()) for packed in vote_table["votes"]]
    totals = np.zeros(
        (
            n_settings,
            max((int(positions.max()) + 1 for positions, _ in payloads), default=0),
        ),
        np.int64,
    )
    for positions, votes_by_setting in payloads:
        positions = positions.astype(np.intp)
        for i, votes in votes_by_setting.items():
            np.add.at(totals[i], positions, votes.astype(np.int64))
    return totals
