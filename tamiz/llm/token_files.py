"""Store a corpus as a single stream of token ids, in compressed blocks that can be decoded independently.

A token folder contains two Parquet tables. `blocks` has one row per block of whole documents: its partition
of the stream (`part`), its token `offset` within that partition, `n_ids`, the documents' `doc_ids` and `lengths`,
and the `payload` in the `range_coder` format. `parts` has each partition's `start` offset in the stream. Both are
committed by Spark's writer, so task retries don't produce duplicates.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tamiz.functions import sql, vectors
from tamiz.llm import range_coder
from tamiz.llm.texts import (
    TEXT_EXPR,
    iter_bounded_ranges,
    split_bytes,
    flatten_lists,
    lengths_to_offsets,
    slice_batches,
)
from tamiz.llm.tokenizer import Encoder, Vocabulary
from tamiz.runtime import materialize_lookup

BLOCK_IDS = 4 << 20

# Maximum bytes of text that a single task sorts and encodes.
PART_BYTES = 160 << 20

_SLICE_BYTES = 8 << 20
_BLOCK_SCHEMA = "part int, offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, payload binary"

# Payloads are large and already compressed, so limit each row group to a few of them.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to a new folder in ascending `doc_id` order.

    A null or empty text produces only the end id. Null doc ids sort first, and rows with duplicate doc ids are
    all written, ordered by text hash. Documents are never split, so a block can exceed `block_ids` tokens.
    An empty DataFrame produces a folder with no blocks.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.broadcast(spark, tokenizer_file)
    alphabet_size = max(len(vocabulary.value.widths), end_id + 1)

    def encode_partition(batches):
        encoder = Encoder(vocabulary.value)
        partition_id = TaskContext.get().partitionId()
        offset = 0
        encoded_batches = (
            _encode_with_end_id(batch, encoder, end_id)
            for batch in slice_batches(batches, _SLICE_BYTES)
        )
        for block in _batch_into_blocks(encoded_batches, block_ids):
            ids, offsets = flatten_lists(block["ids"])
            columns = {
                "part": pa.array([partition_id], pa.int32()),
                "offset": [offset],
                "n_ids": [len(ids)],
                "doc_ids": vectors.to_list_array(block["doc_id"], [len(block)]),
                "lengths": vectors.to_list_array(np.diff(offsets), [len(block)]),
                "payload": [range_coder.compress(ids, alphabet_size)],
            }
            yield pa.record_batch(columns)
            offset += len(ids)

    n_bytes = docs.selectExpr("nvl(sum(nvl(octet_length(text), 0) + 16), 0)").first()[0]
    n_partitions = max(
        1,
        min(n_bytes >> 20, spark.sparkContext.defaultParallelism),
        math.ceil(n_bytes / PART_BYTES),
    )
    sorted_df = (
        docs.selectExpr("bigint(doc_id) AS doc_id", "xxhash64(text) AS content", "text")
        .repartitionByRange(n_partitions, "doc_id", "content")
        .sortWithinPartitions("doc_id", "content")
    )
    blocks_df = vectors.map_batches(
        sorted_df.selectExpr("doc_id", TEXT_EXPR), encode_partition, _BLOCK_SCHEMA
    )
    blocks_df.write.options(**_BLOCK_FILE_OPTIONS).parquet(f"{folder}/blocks")

    sizes_df = (
        _read_blocks(spark, folder)
        .groupBy("part")
        .agg(*sql.columns(n_ids="sum(n_ids)"))
    )
    sizes_df.selectExpr(
        "part", "sum(n_ids) OVER (ORDER BY part) - n_ids AS start"
    ).write.parquet(f"{folder}/parts")


def read_tokens(
    spark: SparkSession, folder: str, stretch: tuple[int, int] | None = None
) -> DataFrame:
    """Return each document's `doc_id`, `start` offset, `n_tokens`, and `ids` as little-endian uint32 bytes.

    If `stretch` is given, return only the documents that overlap that [start, end) token range, for example to
    resume training mid-stream. Other blocks aren't decoded. Reading fails if a block has a checksum mismatch.
    """

    def decode_partition(batches):
        for batch in batches:
            for start, doc_ids, lengths, payload in zip(*batch.columns):
                ids = range_coder.decompress(payload.as_py())
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                if offsets[-1] != len(ids):
                    raise range_coder.CorruptBlockError(
                        "The documents' lengths don't add up to the block's."
                    )
                packed_ids = split_bytes(ids.view(np.uint8), 4 * offsets, pa.binary())
                columns = [
                    doc_ids.values,
                    start.as_py() + offsets[:-1],
                    lengths.values,
                    packed_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def filter_to_range(df: DataFrame, length_col: str) -> DataFrame:
        return (
            df.where(
                f"greatest(start, {stretch[0]}) < least(start + {length_col}, {stretch[1]})"
            )
            if stretch
            else df
        )

    blocks_df = _read_blocks(spark, folder)
    parts_df = materialize_lookup(spark.read.parquet(f"{folder}/parts"))
    if stretch:
        # Filter on `part` so that predicate pushdown can skip row groups outside the token range.
        first_part, last_part = parts_df.selectExpr(
            *(f"nvl(max(IF(start <= {bound}, part, 0)), 0)" for bound in stretch)
        ).first()
        blocks_df = blocks_df.where(f"part BETWEEN {first_part} AND {last_part}")
    joined_df = blocks_df.join(parts_df, "part").selectExpr(
        "start + offset AS start", "n_ids", "doc_ids", "lengths", "payload"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return filter_to_range(
        vectors.map_batches(
            filter_to_range(joined_df, "n_ids").drop("n_ids"), decode_partition, schema
        ),
        "n_tokens",
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")


def _encode_with_end_id(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int
) -> pa.RecordBatch:
    ids, offsets = flatten_lists(encoder.encode(batch["text"]))
    terminated_ids = vectors.to_list_array(
        np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
    )
    # Copy the doc ids, because a zero-copy slice would keep the input batch's texts in memory.
    return pa.record_batch(
        [pa.concat_arrays([batch["doc_id"]]), terminated_ids], ["doc_id", "ids"]
    )


def _batch_into_blocks(
    batches: Iterable[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Regroup documents into batches of about `block_ids` tokens."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        *full_blocks, remainder = (
            combined[start:end]
            for start, end in iter_bounded_ranges(
                flatten_lists(combined["ids"])[1], block_ids
            )
        )
        yield from full_blocks
        pending = [remainder]
    yield from pending
