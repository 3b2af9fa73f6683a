"""BPE encoding and decoding, with chunk deduplication so passages shared across documents are encoded once.

Texts are split by content-defined chunking: a rolling hash picks boundaries from the preceding bytes only, so a
shared passage yields the same chunks at any offset. Chunk digests are counted across the corpus. Each shared chunk
is encoded from one document, and its token ids are joined to the others. Boundaries can fall inside words, so
the text around each one is then re-encoded over an expanding window until the ids match on both sides.
"""

import hashlib
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tamiz.functions import sql, vectors
from tamiz.llm import texts
from tamiz.llm.joins import stashed_name, restore_columns, salted_join, stash_columns
from tamiz.llm.texts import (
    TEXT_EXPR,
    byte_strings,
    split_bytes,
    flatten_bytes,
    flatten_lists,
    map_texts,
)
from tamiz.llm.tokenizer import Encoder, Vocabulary, word_boundaries
from tamiz.runtime import stage

CHUNK_BYTES = 512

_WINDOW = 32
_GEAR = np.frombuffer(hashlib.shake_128(b"gear").digest(4 * 256), "<u4")

# Join key between a row and its chunks. On a hash collision, rows just receive extra chunks that they don't need.
_DOC_KEY_EXPR = "xxhash64(doc_id, text) AS holder"


def encode(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, identical to tokenizing its full text without adding special tokens.

    Null or empty text produces no ids. Every input row is returned, even with a null or duplicate `doc_id`, and
    empty input returns no rows. Texts are compressed and shuffled once. `round_trip` adds the decoded `text`,
    as `decode` would, but without a second Python process per task.
    """
    vocabulary = Vocabulary.broadcast(docs.sparkSession, tokenizer_file)
    keyed_df = docs.selectExpr(_DOC_KEY_EXPR, "bigint(doc_id) AS doc_id", TEXT_EXPR)

    def hash_chunks(column):
        chunks, counts = split_chunks(column, chunk_bytes)
        return [vectors.to_list_array(_digests(chunks), counts)]

    digests_df = map_texts(
        keyed_df.drop("doc_id"), hash_chunks, "digests array<binary>"
    )
    doc_chunks_df = stage(
        digests_df.selectExpr("holder", "explode(array_distinct(digests)) AS digest")
    )
    counts_df = doc_chunks_df.groupBy("digest").agg(
        *sql.columns(n_rows="count(*)", first_holder="min(holder)")
    )
    shared_df = stage(counts_df.where("n_rows > 1"))

    # Both joins on the texts use the same plan, so the second reuses the first one's shuffle.
    packed_df = map_texts(keyed_df, _pack_texts, "packed binary, n_bytes bigint").where(
        "holder IS NOT NULL"
    )
    encoded = _encode_shared_chunks(packed_df, shared_df, vocabulary, chunk_bytes)
    chunk_tokens_df = salted_join(
        doc_chunks_df, encoded, "digest", "n_rows", "holder", weights=shared_df
    )
    lookup_df = chunk_tokens_df.groupBy("holder").agg(
        *sql.columns(parcel="collect_set(struct(digest, ids))")
    )

    def encode_batches(batches):
        encoder = Encoder(vocabulary.value)
        for batch, column in _unpack_text_slices(batches):
            digests, packed_ids = batch["parcel"].flatten().flatten()
            cached_chunks = pa.StructArray.from_arrays(
                [digests, _unpack_ids(packed_ids, vocabulary.value)], ["digest", "ids"]
            )
            ids = join_chunks(column, cached_chunks, encoder, chunk_bytes)
            result = pa.record_batch([batch["doc_id"], ids], ["doc_id", "ids"])
            yield (
                result.append_column("text", vocabulary.value.decode(ids))
                if round_trip
                else result
            )

    joined_df = packed_df.join(lookup_df.hint("merge"), "holder", "left")
    return vectors.map_batches(
        joined_df,
        encode_batches,
        "doc_id bigint, ids array<int>" + round_trip * ", text string",
    )


def decode(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode the `ids` array, including special tokens, and add or replace the `text` column.

    Null or empty arrays decode to an empty string, null and unknown ids are skipped, and incomplete UTF-8
    sequences decode to U+FFFD.
    """
    vocabulary = Vocabulary.broadcast(encoded.sparkSession, tokenizer_file)
    stashed_df = stash_columns(encoded)
    ids_col = stashed_name(encoded, "ids")

    def decode_batches(batches):
        for batch in batches:
            id_lists = batch[ids_col]
            for start, end in texts.iter_bounded_ranges(
                id_lists.offsets.to_numpy(), texts.SLICE_BYTES // 4
            ):
                yield batch[start:end].append_column(
                    "text", vocabulary.value.decode(id_lists[start:end])
                )

    return restore_columns(
        vectors.map_batches(
            stashed_df, decode_batches, vectors.extend_schema(stashed_df, "text string")
        ),
        encoded,
        text="text",
    )


def split_chunks(column: pa.Array, chunk_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Return the content-defined chunks of all texts, about `chunk_bytes` each, and the chunk count per text."""
    data, offsets = flatten_bytes(column)
    # Compute the gear hash, h = 2 * h + gear[byte], at every position. Each pass doubles the window size.
    hashes, window_size = _GEAR.take(data), 1
    while window_size < _WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    cut_points = np.flatnonzero(hashes[:-1] < (2**32 - 1) // chunk_bytes) + 1
    text_starts = offsets[np.searchsorted(offsets, cut_points, "right") - 1]
    cut_points = cut_points[
        (cut_points - text_starts >= _WINDOW) & (data[cut_points] & 0xC0 != 0x80)
    ]
    cut_points = np.union1d(
        cut_points[np.diff(cut_points, prepend=0) >= min(_WINDOW, chunk_bytes // 2)],
        offsets,
    )
    return split_bytes(data, cut_points), np.diff(np.searchsorted(cut_points, offsets))


def join_chunks(
    column: pa.Array, cached_chunks: pa.StructArray, encoder: Encoder, chunk_bytes: int
) -> pa.ListArray:
    """Return each text's token ids, reusing `cached_chunks` (digest, ids) and re-encoding around chunk boundaries."""
    chunks, _ = split_chunks(column, chunk_bytes)
    lookup_idx = (
        pc.index_in(_digests(chunks), cached_chunks.field("digest"))
        .fill_null(-1)
        .to_numpy()
        .copy()
    )
    uncached_idx = np.flatnonzero(lookup_idx < 0)
    lookup_idx[uncached_idx] = len(cached_chunks) + np.arange(len(uncached_idx))
    new_ids = encoder.encode(chunks.take(uncached_idx))
    ids, _ = flatten_lists(
        pa.concat_arrays([cached_chunks.field("ids").cast(new_ids.type), new_ids]).take(
            lookup_idx
        )
    )

    data, offsets = flatten_bytes(column)
    ids = _reencode_boundaries(
        ids, np.setdiff1d(flatten_bytes(chunks)[1], offsets), data, offsets, encoder
    )
    return vectors.to_list_array(
        ids, np.diff(np.searchsorted(encoder.vocabulary.positions(ids), offsets))
    )


def _reencode_boundaries(
    ids: np.ndarray,
    cut_points: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    encoder: Encoder,
) -> np.ndarray:
    """Re-encode a window around each chunk boundary, doubling it until its first and last ids match the existing ones.

    The result is exact because windows align with word boundaries, so ids outside a window don't depend on its text.
    """
    if not len(cut_points):
        return ids
    word_offsets = word_boundaries(data, offsets)
    token_offsets = encoder.vocabulary.positions(ids)
    left_idx = np.searchsorted(word_offsets, cut_points)
    right_idx = np.searchsorted(word_offsets, cut_points, "right") - 1
    text_idx = np.searchsorted(offsets, cut_points)
    radius = np.ones(len(cut_points), np.int64)
    while True:
        starts = np.maximum(
            word_offsets.take(left_idx - radius, mode="clip"), offsets[text_idx - 1]
        )
        ends = np.minimum(
            word_offsets.take(right_idx + radius, mode="clip"), offsets[text_idx]
        )
        starts = np.minimum.accumulate(starts[::-1])[::-1]
        ends = np.maximum.accumulate(ends)
        is_new_window = np.append(True, starts[1:] >= ends[:-1])
        window_bounds = np.column_stack(
            [starts[is_new_window], ends[np.roll(is_new_window, -1)]]
        )
        windows = encoder.encode(
            split_bytes(data, window_bounds.ravel()).take(
                2 * np.arange(len(window_bounds))
            )
        )
        new_ids, new_offsets = flatten_lists(windows)
        token_bounds = np.searchsorted(token_offsets, window_bounds)
        ids_match = ids[token_bounds - [0, 1]] == np.column_stack(
            [new_ids[new_offsets[:-1]], new_ids[new_offsets[1:] - 1]]
        )
        converged = (ids_match | np.isin(window_bounds, offsets)).all(axis=1)
        if converged.all():
            break
        radius[~converged[np.cumsum(is_new_window) - 1]] *= 2

    segments = vectors.to_list_array(
        ids, np.diff(token_bounds.ravel(), prepend=0, append=len(ids))
    )
    order = np.arange(len(segments))
    order[1::2] = len(segments) + np.arange(len(windows))
    return flatten_lists(pa.concat_arrays([segments, windows]).take(order))[0]


def _encode_shared_chunks(
    packed_df: DataFrame, shared_df: DataFrame, vocabulary: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Return the packed `ids` of each shared chunk, encoded from the document identified by `first_holder`."""
    assignments = shared_df.groupBy(*sql.columns(holder="first_holder"))
    assignments = assignments.agg(
        *sql.columns(duties="collect_list(struct(digest, n_rows))")
    )

    def encode_assigned_chunks(batches):
        encoder = Encoder(vocabulary.value)
        for batch, column in _unpack_text_slices(_deduplicate_adjacent_docs(batches)):
            chunks = split_chunks(column, chunk_bytes)[0]
            assigned_chunks = batch["duties"].flatten()
            chunk_idx = pc.index_in(assigned_chunks.field("digest"), _digests(chunks))
            matched = pa.RecordBatch.from_struct_array(
                assigned_chunks.filter(chunk_idx.is_valid())
            )
            ids = encoder.encode(chunks.take(chunk_idx.drop_null()))
            yield matched.append_column("ids", _pack_ids(ids, vocabulary.value))

    assigned_df = packed_df.join(assignments.hint("merge"), "holder")
    return vectors.map_batches(
        assigned_df, encode_assigned_chunks, "digest binary, n_rows bigint, ids binary"
    )


def _deduplicate_adjacent_docs(batches):
    """Deduplicate rows by `holder`, relying on the sort-merge join to emit duplicates consecutively."""
    prev_key = None
    for batch in batches:
        doc_keys = batch["holder"].to_numpy()
        yield batch.filter(
            np.append(doc_keys[0] != prev_key, doc_keys[1:] != doc_keys[:-1])
        )
        prev_key = doc_keys[-1]


def _digests(chunks: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(chunk).digest()[:16] for chunk in byte_strings(chunks)],
        pa.binary(),
    )


def _pack_texts(column: pa.Array) -> list[pa.Array]:
    return [_compress(byte_strings(column)), pc.binary_length(column)]


def _unpack_text_slices(batches):
    """Yield size-bounded batch slices along with their decompressed texts."""
    for batch in batches:
        for start, end in texts.iter_bounded_ranges(
            texts.lengths_to_offsets(batch["n_bytes"].to_numpy()), texts.SLICE_BYTES
        ):
            yield batch[start:end], _decompress(batch["packed"][start:end]).view(
                pa.string()
            )


def _pack_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    downcast_ids = ids.astype(vocabulary.id_type)
    return _compress(
        downcast_ids[start:end].tobytes() for start, end in pairwise(offsets)
    )


def _unpack_ids(packed: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    data, offsets = flatten_bytes(_decompress(packed))
    return vectors.to_list_array(
        data.view(vocabulary.id_type), np.diff(offsets) // vocabulary.id_type.itemsize
    )


def _compress(contents: Iterable[bytes]) -> pa.Array:
    return pa.array(map(zstandard.ZstdCompressor().compress, contents), pa.binary())


def _decompress(packed: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, byte_strings(packed)), pa.binary()
    )
