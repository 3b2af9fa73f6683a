"""Helpers for reading tables as file streams and running queries with the available-now trigger."""

import threading
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tamiz.sources import files
from tamiz.sources.schemas import STREAM_SCHEMAS
from tamiz.sources.workspace import Layer, Workspace

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    path = f"{data_dir}/{table}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No table {table} in {data_dir}.")
    if not files.is_folder(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{table}}}.parquet"
    return (
        spark.readStream.schema(STREAM_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream by `keys`, regardless of how late duplicates arrive.

    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated first to keep a
    hot key from overloading a single task. Only the key columns leave the JVM for this step.
    A salted pre-deduplication would instead double the shuffle and the state.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(key_structs: pa.Array) -> pa.Array:
        indexed_keys = pa.Table.from_struct_array(key_structs).append_column(
            "_row", pa.array(np.arange(len(key_structs)))
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )["_row_min"]
        return pa.array(
            np.bincount(first_indices.to_numpy(), minlength=len(key_structs)) > 0
        )

    return stream_df.where(
        is_first_in_batch.asNondeterministic()(F.struct(*keys))
    ).dropDuplicates(keys)


def append_to_table(
    stream_df: DataFrame, workspace: Workspace, layer: Layer, name: str
) -> DataFrame:
    """Append the stream's rows exactly once to a Parquet table, and return that table."""
    path = workspace.path(layer, f"{name}.parquet")
    _run_available_now(
        stream_df.writeStream.format("parquet").option("path", path), workspace, name
    )
    return workspace.spark.read.schema(stream_df.schema).parquet(path)


def for_each_batch(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch` with each micro-batch and its ID. The last batch is replayed after a failure."""
    _run_available_now(
        stream_df.writeStream.foreachBatch(process_batch), workspace, name
    )


def _run_available_now(
    writer: DataStreamWriter, workspace: Workspace, name: str
) -> None:
    """Run the query until all available files have been processed.

    Duplicates may arrive arbitrarily late, so deduplication state is never evicted. Unless the session
    configures a state store, RocksDB is used so that state isn't limited by the executor heap.
    """
    conf = workspace.spark.conf
    writer = writer.option(
        "checkpointLocation", workspace.path(Layer.PROGRESS, name)
    ).trigger(availableNow=True)
    with _start_lock:
        temp_conf = (
            {}
            if conf.get(_STATE_STORE, None)
            else {k: v for k, v in _ROCKSDB.items() if not conf.get(k, None)}
        )
        try:
            for key, value in temp_conf.items():
                conf.set(key, value)
            query = writer.start()
        finally:
            for key in temp_conf:
                conf.unset(key)
    query.awaitTermination()
