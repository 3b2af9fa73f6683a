"""Helpers for processing array columns as NumPy matrices inside Arrow tasks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tamiz.runtime import ship_package, tune_worker

# Distance matrices are processed in chunks of this many entries so that each chunk fits in the CPU cache.
_MAX_SLICE_ENTRIES = 1 << 16


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays or byte strings to a matrix with one row per value."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        width = len(column[0].as_py())
        fixed = column.cast(pa.binary(width))
        return np.frombuffer(
            fixed.buffers()[1], np.uint8, len(fixed) * width, fixed.offset * width
        ).reshape(-1, width)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an array column by splitting `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_column(values: np.ndarray) -> pa.Array:
    """Convert a vector to a scalar column, a byte matrix to a binary column, or any other matrix to an array column."""
    if values.ndim == 1:
        return pa.array(values)
    if values.dtype == np.uint8:
        return pa.Array.from_buffers(
            pa.binary(values.shape[1]),
            len(values),
            [None, pa.py_buffer(values.tobytes())],
        )
    return to_list_array(values.ravel(), np.full(len(values), values.shape[1]))


def extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    """Return the DataFrame's schema with the columns in `extra_ddl` appended."""
    return StructType([*df.schema, *StructType.fromDDL(extra_ddl)])


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str | StructType
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this package to the executors and skipping empty batches."""
    ship_package(df.sparkSession)

    def process_partition(batches: Iterator) -> Iterator:
        tune_worker()
        yield from func(batch for batch in batches if batch.num_rows)
        # Workers are reused across tasks, and an idle one shouldn't hold on to its peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def append_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    schema: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the columns that `func` returns for each batch, and remove the input columns listed in `drop`."""
    retained_fields = [field for field in df.schema if field.name not in drop]
    new_fields = StructType.fromDDL(schema).fields
    names = [field.name for field in retained_fields + new_fields]
    new_types = [to_arrow_type(field.dataType) for field in new_fields]

    def append_to_batches(batches):
        for batch in batches:
            retained_cols = [batch[name] for name in names[: -len(new_types)]]
            new_cols = [
                to_column(values).cast(dtype)
                for values, dtype in zip(func(batch), new_types, strict=True)
            ]
            yield pa.record_batch(retained_cols + new_cols, names)

    return map_batches(df, append_to_batches, StructType(retained_fields + new_fields))


def map_vectors(
    df: DataFrame, func: Callable[[np.ndarray], Sequence[np.ndarray]], schema: str
) -> DataFrame:
    """Replace the array column `x` with the columns that `func` computes from a matrix of its values."""
    return append_columns(
        df, lambda batch: func(to_matrix(batch["x"])), schema, drop=["x"]
    )


def squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", rows, rows)


def distance_factors(
    rows: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Augment two point sets so that `left @ right.T` gives their pairwise squared distances."""
    left = np.column_stack([rows, squared_norms(rows), np.ones(len(rows), rows.dtype)])
    return left, np.column_stack(
        [-2 * points, np.ones(len(points), points.dtype), squared_norms(points)]
    )


def squared_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between two point sets with a single matrix product."""
    left, right = distance_factors(rows, points)
    product = left @ right.T
    return np.maximum(product, 0, out=product)


def iter_row_slices(n_rows: int, width: int) -> Iterator[slice]:
    """Yield cache-sized row slices for a computation that produces `width` values per row."""
    chunk_size = max(64, _MAX_SLICE_ENTRIES // max(1, width))
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each row's nearest centre index. Subtracting the median centre avoids precision loss at large offsets."""
    origin = np.median(centres, axis=0)
    centres = centres - origin
    left = np.column_stack([rows - origin, np.ones(len(rows))])
    right = np.vstack([-2 * centres.T, squared_norms(centres)])
    nearest = np.empty(len(rows), np.intp)
    for chunk in iter_row_slices(len(rows), len(centres)):
        nearest[chunk] = (left[chunk] @ right).argmin(axis=1)
    return nearest


def k_nearest(
    rows: np.ndarray, points: np.ndarray, k: int, skip_self: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each row's k nearest neighbours in a small set, nearest first.

    Set `skip_self` to exclude self-matches when `rows` and `points` are the same.
    """
    origin = np.median(points, axis=0)
    rows, points = rows - origin, points - origin
    nearest = np.empty((len(rows), k), np.intp)
    for chunk in iter_row_slices(len(rows), len(points)):
        sq_dists = squared_distances(rows[chunk], points)
        if skip_self:
            np.fill_diagonal(sq_dists[:, chunk], np.inf)
        nearest[chunk] = np.sort(sq_dists.argpartition(k - 1)[:, :k])
    sq_dists = squared_norms(points[nearest] - rows[:, None])
    order = sq_dists.argsort(kind="stable")
    return np.take_along_axis(nearest, order, axis=1), np.take_along_axis(
        sq_dists, order, axis=1
    )


def bisect_decreasing(
    func: Callable[[np.ndarray], np.ndarray], target: float, n_rows: int
) -> np.ndarray:
    """Solve `func(x) == target` for positive x in each row by bisection in log space. `func` must be decreasing."""
    exponent = np.zeros(n_rows)
    for step in 32 / 2 ** np.arange(20):
        exponent += np.where(func(np.exp(exponent)) > target, step, -step)
    return np.exp(exponent)


def sums_by_group(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum each column by group."""
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in rows.T]
    )


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def hash_to_uniform(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash each 64-bit id or row of doubles to a deterministic uniform in [0, 1) with the SplitMix64 finaliser."""
    words = (
        (keys + 0.0).view(np.uint64).T if keys.ndim == 2 else [keys.astype(np.uint64)]
    )
    state = np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for word in words:
        state = state + word
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    return (state >> np.uint64(11)) / 2.0**53


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(values, -700)))
