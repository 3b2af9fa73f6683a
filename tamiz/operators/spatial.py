"""Spatial partitioning of a table of points into compact cells of bounded size."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tamiz.functions import sql, vectors
from tamiz.functions.kdtree import KDTree, find_binary_axes
from tamiz.operators.splitting import uniform
from tamiz.runtime import task_count

# Target minimum and maximum number of points per cell. Both are soft limits.
MIN_POINTS_PER_CELL = 3000
MOST_PER_CELL = 40_000

# Cap on the leaves across all trees. A table that would exceed it first gets larger cells, up to MAX_CELL_SIZE.
MAX_LEAVES = 32_768
MAX_CELL_SIZE = 1_000_000

_SAMPLES_PER_LEAF = 32
_MIN_SAMPLE_SIZE = 2048

# Number of points that a task compares with a query point in one batch.
LOCAL_LEAF_SIZE = 192


@dataclass(frozen=True)
class CellIndex:
    """Spatial index with one k-d tree per fold, built from a bounded sample like a range partitioner.

    The sample only determines the cell boundaries. If the maximum cell size is still too small, each
    leaf is hash-partitioned by id into `parts` cells, and a query that reaches the leaf probes all of them.
    """

    trees: dict[int, KDTree]
    parts: int
    n_points: int
    has_categories: bool

    @classmethod
    def of(cls, points: DataFrame) -> "CellIndex":
        """Build the index from a DataFrame with `fold`, `id` and `x` columns."""
        fold_stats = sorted(
            points.groupBy("fold")
            .agg(*sql.columns(n="count(*)", width="max(size(x))"))
            .collect()
        )
        n_points = sum(n for _, n, _ in fold_stats)
        trees = {
            fold: KDTree.build(np.zeros((1, n_dims)), 1)
            for fold, _, n_dims in fold_stats
        }
        leaf_counts = {}
        fractions = {}
        has_categories = False
        for fold, n, _ in fold_stats:
            target_leaves = task_count(
                points.sparkSession,
                n,
                MIN_POINTS_PER_CELL * len(fold_stats),
                MOST_PER_CELL,
            )
            leaf_counts[fold] = min(target_leaves, math.ceil(MAX_LEAVES * n / n_points))
            if leaf_counts[fold] > 1:
                fractions[fold] = (
                    max(_MIN_SAMPLE_SIZE, _SAMPLES_PER_LEAF * leaf_counts[fold]) / n
                )
        if fractions:
            sample = points.where(
                f"{uniform('id', 0)} < {sql.lookup('fold', fractions)}"
            ).select("fold", "id", "x")
            sample = sample.toArrow().sort_by("id")
            has_categories = bool(
                find_binary_axes(vectors.to_matrix(sample["x"])).any()
            )
            for fold, indices in vectors.positions_by_value(sample["fold"].to_numpy()):
                # Splitting can produce leaves as small as half the leaf size, so set it above the target mean.
                leaf_size = math.ceil(1.4 * len(indices) / leaf_counts[fold])
                trees[fold] = KDTree.build(
                    vectors.to_matrix(sample["x"].take(indices)), leaf_size
                )
        parts = max(1, math.ceil(n_points / (MAX_LEAVES * MAX_CELL_SIZE)))
        return cls(
            {fold: tree.covering_space() for fold, tree in trees.items()},
            parts,
            n_points,
            has_categories,
        )

    def tightened(self, points: DataFrame) -> "CellIndex":
        """Return a copy with each cell's bounding box shrunk to fit its `points`.

        A category that is absent from a cell then adds to the distance to that cell.
        """
        coords = points.selectExpr(
            "fold", f"cell DIV {self.parts} AS leaf", "posexplode(x) AS (axis, value)"
        )
        bounds = (
            coords.groupBy("fold", "leaf", "axis")
            .agg(*sql.columns(low="min(value)", high="max(value)"))
            .toArrow()
        )
        trees = {}
        for fold, indices in vectors.positions_by_value(bounds["fold"].to_numpy()):
            tree, (_, leaf, axis, *min_max) = self.trees[fold], (
                column.to_numpy() for column in bounds.take(indices)
            )
            boxes = np.array([tree.low[tree.leaves], tree.high[tree.leaves]])
            boxes[
                :, leaf - self._first_cells(fold, tree.leaves[0]) // self.parts, axis
            ] = min_max
            trees[fold] = tree.around(*boxes)
        return replace(self, trees=trees)

    @property
    def n_cells(self) -> int:
        return self.parts * sum(len(tree.leaves) for tree in self.trees.values())

    @property
    def is_cut(self) -> bool:
        """Whether any fold is partitioned into more than one cell."""
        return self.n_cells > len(self.trees)

    def with_home(self, df: DataFrame) -> DataFrame:
        """Add the `cell` that contains each row, dropping rows whose fold has no indexed points."""
        df = df.where(f"fold IN ({sql.listed([None, *self.trees])})")
        if not self.is_cut:
            cell_by_fold = {fold: cell for cell, fold in enumerate(self.trees)}
            return df.selectExpr(
                "*", f"bigint({sql.lookup('fold', cell_by_fold)}) AS cell"
            )

        def assign_cells(batch: pa.RecordBatch) -> list[np.ndarray]:
            cells = (
                vectors.hash_to_uniform(batch["id"].to_numpy(), 0) * self.parts
            ).astype(np.int64)
            for fold, indices in vectors.positions_by_value(batch["fold"].to_numpy()):
                cells[indices] += self._first_cells(
                    fold, self.trees[fold].home(vectors.to_matrix(batch["x"])[indices])
                )
            return [cells]

        return vectors.append_columns(df, assign_cells, "cell bigint")

    def with_visits(
        self,
        df: DataFrame,
        radius: float,
        node_filter: Callable | None = None,
        filter_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Replicate each row once for every `cell` within `radius`.

        `node_filter(node, *values of filter_columns)` can prune subtrees for individual rows.
        """

        def replicate_rows(fold: int, batch: pa.RecordBatch) -> pa.RecordBatch:
            values = [batch[name].to_numpy() for name in filter_columns]
            predicate = node_filter and (
                lambda node, idx: node_filter(node, *(column[idx] for column in values))
            )
            indices, cells = self.cells_reached(
                fold,
                vectors.to_matrix(batch["x"]),
                np.full(len(batch), radius),
                predicate,
            )
            return batch.take(indices).append_column("cell", pa.array(cells))

        def replicate_batches(batches):
            for batch in batches:
                for fold, indices in vectors.positions_by_value(
                    batch["fold"].to_numpy()
                ):
                    yield replicate_rows(fold, batch.take(indices))

        return vectors.map_batches(
            df, replicate_batches, vectors.extend_schema(df, "cell bigint")
        )

    def cells_reached(
        self,
        fold: int,
        x: np.ndarray,
        radii: np.ndarray,
        node_filter: Callable | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row index, cell) pairs, sorted by row, for the cells within each row's search radius."""
        row_chunks = [np.empty(0, np.int64)]
        leaf_chunks = [np.empty(0, np.int64)]
        for leaf, matched_rows in self.trees[fold].reached(x, radii**2, node_filter):
            row_chunks.append(matched_rows)
            leaf_chunks.append(np.full(len(matched_rows), leaf))
        indices = np.concatenate(row_chunks)
        first_cells = self._first_cells(fold, np.concatenate(leaf_chunks))
        order = np.argsort(indices, kind="stable")
        return (
            indices[order].repeat(self.parts),
            (first_cells[order, None] + np.arange(self.parts)).ravel(),
        )

    def _first_cells(self, fold: int, leaves: np.ndarray) -> np.ndarray:
        """Return the first cell id of each leaf. Cells are numbered from 0 by fold, leaf and part."""
        leaf_offset = sum(
            len(tree.leaves)
            for other_fold, tree in self.trees.items()
            if other_fold < fold
        )
        return self.parts * (leaf_offset + self.trees[fold].leaves.searchsorted(leaves))
