"""Feature vectors cached on the executors as NumPy blocks, for iterative algorithms.

This is the library's only use of RDDs. A pass over cached blocks avoids query planning and
row-to-Arrow conversion, which would otherwise be repeated on every iteration.
"""

import math
import operator
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from tamiz.functions import vectors
from tamiz.operators.splitting import oversampling_fraction
from tamiz.runtime import tune_worker

BLOCK_ROWS = 30_000

# Maximum fan-in when merging partial results. Above this, they are tree-reduced on the executors first.
MERGE_WIDTH = 48

# Number of partitions to combine into one task when rows are only a few bytes each.
_PARTITIONS_PER_TASK = 16


class Block(NamedTuple):
    """A batch of rows from one fold: ids, feature vectors, optional labels, and state carried between iterations."""

    fold: int
    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray | None
    state: dict | None = None


class Blocks:
    """An RDD of blocks, persisted while used as a context manager. Lost blocks are recomputed from lineage."""

    def __init__(self, rdd: RDD, storage: StorageLevel = StorageLevel.MEMORY_AND_DISK):
        self.rdd, self.storage = rdd, storage

    def __enter__(self) -> "Blocks":
        self.rdd.persist(self.storage)
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def release(self) -> None:
        self.rdd.unpersist()

    @classmethod
    def of(cls, df: DataFrame) -> "Blocks":
        """Build blocks from a DataFrame with `id`, the array column `x`, and optionally `fold` and `label`."""
        selected_df = df.select(
            *(name for name in ("fold", "id", "x", "label") if name in df.columns)
        )
        serialized_df = vectors.map_batches(selected_df, _pack, "block binary")
        return cls(serialized_df.rdd.map(lambda row: pickle.loads(row.block)))

    def map(self, transform: Callable[[Block], Block]) -> "Blocks":
        return Blocks(self.rdd.map(transform), self.storage)

    def gathered(self) -> "Blocks":
        """Shuffle blocks of narrow rows into fewer partitions, for algorithms with many short passes.

        After the shuffle, tasks no longer include the source's query plan. Blocks are cached uncompressed
        to avoid decompressing them on every pass.
        """
        n_partitions = self.rdd.getNumPartitions()
        n_tasks = max(
            min(n_partitions, self.rdd.context.defaultParallelism),
            n_partitions // _PARTITIONS_PER_TASK,
        )
        keyed_rdd = self.rdd.mapPartitionsWithIndex(
            lambda index, blocks: (
                (index * n_tasks // n_partitions, block) for block in blocks
            )
        )
        return Blocks(
            keyed_rdd.partitionBy(n_tasks, int).values(),
            StorageLevel.MEMORY_AND_DISK_DESER,
        )

    def reduce(
        self, map_fn: Callable[[Block], dict], merge_fn: Callable = operator.add
    ) -> dict:
        """Aggregate in one pass: `map_fn` maps each block to a bounded-size dict, and `merge_fn` merges values by key."""

        def merge_dicts(acc: dict, partial: dict) -> dict:
            for key, value in partial.items():
                acc[key] = merge_fn(acc[key], value) if key in acc else value
            return acc

        def reduce_partition(blocks: Iterator[Block]) -> list[dict]:
            tune_worker()
            return [reduce(merge_dicts, map(map_fn, blocks), {})]

        partials_rdd = self.rdd.mapPartitions(reduce_partition)
        n_partitions = self.rdd.getNumPartitions()
        if n_partitions <= MERGE_WIDTH:
            return reduce(merge_dicts, partials_rdd.collect(), {})
        return partials_rdd.treeReduce(
            merge_dicts, depth=math.ceil(math.log(n_partitions, MERGE_WIDTH))
        )

    def luckiest(
        self, size: int, key_fn: Callable[[Block], np.ndarray]
    ) -> dict[int, np.ndarray]:
        """Return a bottom-k sample per fold: one vector for each of the `size` smallest finite keys, in key order."""

        def bottom_k(*partials: np.ndarray) -> np.ndarray:
            candidates = np.vstack(partials)
            return candidates[np.unique(candidates[:, 0], return_index=True)[1][:size]]

        def sample_block(block: Block) -> dict:
            keys = key_fn(block)
            return {
                block.fold: bottom_k(
                    np.column_stack([keys, block.x])[np.isfinite(keys)]
                )
            }

        return {
            fold: sampled[:, 1:]
            for fold, sampled in self.reduce(sample_block, bottom_k).items()
        }

    def sample(self, size: int, n_rows: int, seed: int) -> dict[int, np.ndarray]:
        """Uniformly sample up to `size` vectors per fold, in random order. `n_rows` is the approximate fold size."""
        fraction = oversampling_fraction(size, n_rows)

        def generate_keys(block: Block) -> np.ndarray:
            keys = vectors.hash_to_uniform(block.ids, seed)
            return np.where(keys < fraction, keys, np.inf)

        return self.luckiest(size, generate_keys)


def add_each(left: tuple, right: tuple) -> tuple:
    """Add two tuples element-wise. Intended as a merge function for `Blocks.reduce`."""
    return tuple(map(operator.add, left, right))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in to_blocks(batches):
        yield pa.record_batch(
            [pa.array([pickle.dumps(block, pickle.HIGHEST_PROTOCOL)])], ["block"]
        )


def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Convert a partition's record batches into blocks of about `BLOCK_ROWS` rows."""

    def split_by_fold(table: pa.Table) -> Iterator[Block]:
        ids = table["id"].to_numpy()
        x = vectors.to_matrix(table["x"])
        folds = (
            table["fold"].to_numpy()
            if "fold" in table.column_names
            else np.zeros(len(ids), int)
        )
        y = (
            table["label"].to_numpy().astype(float)
            if "label" in table.column_names
            else None
        )
        for fold, rows in vectors.positions_by_value(folds):
            yield Block(fold, ids[rows], x[rows], None if y is None else y[rows])

    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= BLOCK_ROWS:
            yield from split_by_fold(pa.Table.from_batches(pending))
            pending = []
    if pending:
        yield from split_by_fold(pa.Table.from_batches(pending))
