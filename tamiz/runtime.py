"""Spark session setup, shared storage, and helpers for materialisation, partitioning and concurrent actions."""

import gc
import io
import math
import sys
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tamiz.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

BROADCAST_ROWS = 200_000

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_setup_lock = threading.RLock()
_shipped_to: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_scratch_tables: ContextVar[list[str]] = ContextVar("scratch_tables")


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults. On a cluster, let spark-submit set `master`."""
    builder = SparkSession.builder.appName("tamiz").config(
        map=SESSION_DEFAULTS | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if shared_dir:
            return shared_dir.rstrip("/")
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tamiz-")
        spark.conf.set(CHECKPOINT_SETTING, shared_dir)
        return shared_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/tamiz/{purpose}-{uuid.uuid4().hex[:16]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to the shared directory so that it is computed once and survives executor loss."""
    sc = frame.sparkSession.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialise `frame` as Parquet. Prefer this to `materialize` for wide tables that benefit from column pruning."""
    return stage_result(frame.sparkSession, lambda: frame)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame returned by `compute`, then delete any intermediate tables that it staged."""
    path = new_folder(spark, "stage")
    _scratch_tables.get([]).append(path)
    with scratch_space(spark):
        frame = compute()
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables staged in this context. Write any results that depend on them before exiting."""
    token = _scratch_tables.set(staged_paths := [])
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in staged_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not executors have it installed."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _shipped_to:
            return
        package = Path(__file__).parent
        if package.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in sorted(package.rglob("*.py")):
                    archive.writestr(
                        str(module.relative_to(package.parent)), module.read_bytes()
                    )
            path = f"{new_folder(spark, 'code')}.zip"
            files.write_bytes(spark, path, buffer.getvalue())
            sc.addPyFile(files.qualify_path(spark, path))
        _shipped_to.add(sc)


def tune_worker() -> None:
    """Reduce the GC and page-fault overhead that dominates short tasks. Call at the start of a Python task."""
    _tune_once_per_import(len(sys.modules))


@cache
def _tune_once_per_import(_n_modules: int) -> None:
    # Workers run garbage collection after every task. Freezing avoids traversing the imported modules each time.
    gc.freeze()
    # Freeing one large buffer makes glibc keep smaller ones instead of returning each to the kernel (see
    # mallopt(3)). Page faults would otherwise cost several times the arithmetic on numpy's temporaries.
    np.empty(30 << 20, np.uint8)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that the optimizer knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def broadcast_if_small(frame: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if `n_rows` is at most `BROADCAST_ROWS`. Assumes narrow rows."""
    return frame.hint("broadcast") if n_rows <= BROADCAST_ROWS else frame


def materialize_lookup(frame: DataFrame) -> DataFrame:
    """Materialise and count a lookup table, and broadcast it if small to avoid shuffling the other side of a join."""
    frame = materialize(frame)
    return broadcast_if_small(frame, frame.count())


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def task_count(spark: SparkSession, n_rows: int, fewest: int, most: int) -> int:
    """Return the task count for `n_rows`: one per core, adjusted to give each between `fewest` and `most` rows."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(n_rows // fewest, cores), math.ceil(n_rows / most))


def ensure_min_partitions(frame: DataFrame) -> DataFrame:
    """Repartition a scanned table for expensive per-row work, unless it already has more partitions than cores."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores, frame.columns[0])
        if frame.rdd.getNumPartitions() <= cores
        else frame
    )


def limit_partitions(frame: DataFrame) -> DataFrame:
    """Coalesce to a few partitions per core so that the number of partial sketches doesn't grow with table size."""
    spark = frame.sparkSession
    parallelism = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return frame.coalesce(4 * parallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply `action` to each item concurrently and return the results in input order."""
    return run_concurrently(spark, *(lambda item=item: action(item) for item in items))
