"""Vectorized text utilities for Arrow tasks, built on flat arrays of bytes, characters and words."""

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tamiz.functions import vectors

# Sanitized text passed to tasks: nulls become empty strings and invalid UTF-8 is replaced.
TEXT_EXPR = "make_valid_utf8(nvl(text, '')) AS text"

# Composite join key that distinguishes rows with null or reused ids. Only duplicate rows share a key.
ROW_KEY_EXPR = "struct(doc_id, xxhash64(text) AS content) AS row"

# Approximate amount of text a task processes at a time. Longer documents are not split.
SLICE_BYTES = 2 << 20

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "line_break",
    "stop",
    "punctuation",
    "symbol",
    "other",
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def split_bytes(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Split `data` at `offsets` into an Arrow array without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their boundary offsets. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def iter_bounded_ranges(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split items into (start, end) index ranges that exceed `target_size` by less than their last item's size."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `target_bytes` bytes of `text`."""
    for batch in batches:
        for start, end in iter_bounded_ranges(
            flatten_bytes(batch["text"])[1], target_bytes
        ):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Replace the `text` column with the columns returned by applying `func` to each slice of its values."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    new_fields = StructType.fromDDL(schema).fields
    names = [field.name for field in passthrough_fields + new_fields]
    types = [to_arrow_type(field.dataType) for field in new_fields]

    def transform_batches(batches):
        for batch in slice_batches(batches):
            new_columns = [
                values if isinstance(values, pa.Array) else vectors.to_column(values)
                for values in func(batch["text"])
            ]
            new_columns = [
                column.cast(dtype)
                for column, dtype in zip(new_columns, types, strict=True)
            ]
            yield pa.record_batch(
                batch.drop_columns("text").columns + new_columns, names
            )

    return vectors.map_batches(
        df, transform_batches, StructType(passthrough_fields + new_fields)
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings(strings)), np.uint64, len(strings)
    )


def byte_strings(strings: pa.Array) -> np.ndarray:
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch, dictionary-encoded as `codes` into `vocabulary`. Text i has `counts[i]` words."""

    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize `texts` on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.indices.to_numpy().astype(np.int64),
            encoded.dictionary,
            counts.astype(np.int64),
        )

    def folded(self, punctuation: str) -> "Words":
        """Return the words lowercased, with leading and trailing `punctuation` stripped."""
        encoded = pc.utf8_trim(
            pc.utf8_lower(self.vocabulary), punctuation
        ).dictionary_encode()
        return Words(
            encoded.indices.to_numpy().astype(np.int64)[self.codes],
            encoded.dictionary,
            self.counts,
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """Index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights`, given per vocabulary entry, over the words of each text."""
        return np.bincount(self.owners, weights[self.codes], len(self.counts))

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text term frequencies as (text indices, word codes, counts)."""
        vocab_size = max(1, len(self.vocabulary))
        keys, term_counts = np.unique(
            self.owners * vocab_size + self.codes, return_counts=True
        )
        return *np.divmod(keys, vocab_size), term_counts

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit word n-gram hashes and the n-gram count per text. Texts under n words get one n-gram."""
        padded = np.zeros(len(self.codes) + n * len(self.counts), np.uint64)
        padded[np.arange(len(self.codes)) + n * self.owners] = string_hashes(
            self.vocabulary
        )[self.codes]
        hashes = padded[: len(padded) - n + 1].copy()
        for shift in range(1, n):
            hashes *= _HASH_MULTIPLIER
            hashes += padded[shift : shift + len(hashes)]
        counts = np.maximum(self.counts - n + 1, 1)
        return (
            hashes[concat_ranges(lengths_to_offsets(self.counts + n)[:-1], counts)],
            counts,
        )

    def in_repeated_ngrams(self, n: int) -> np.ndarray:
        """Count the words in each text that are covered by an n-gram repeated within that text."""
        hashes, counts = self.ngrams(n)
        hashes += np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
        order = np.argsort(hashes)
        duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
        starts = concat_ranges(lengths_to_offsets(self.counts)[:-1], counts)[
            order[np.append(duplicates, duplicates + 1)]
        ]
        covered = np.zeros(len(self.codes), bool)
        for shift in range(n):
            covered[starts + shift] = True
        return np.bincount(self.owners[covered], minlength=len(counts))


def count_repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of those duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy()[codes]
        > 0
    )
    text_indices = pc.list_parent_indices(line_lists).to_numpy()[non_blank]
    distinct_keys = np.unique(text_indices * len(lines.dictionary) + codes[non_blank])
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return n_lines, n_lines - np.bincount(
        distinct_keys // len(lines.dictionary), minlength=len(texts)
    )


def character_histograms(texts: pa.Array) -> np.ndarray:
    """Count each text's code points in each of the `CHARACTER_CLASSES`."""
    code_points = np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    n_classes = len(CHARACTER_CLASSES)
    bins = np.repeat(
        np.arange(len(texts)) * n_classes, pc.utf8_length(texts).to_numpy()
    )
    bins += _class_of_code_point()[code_points]
    return np.bincount(bins, minlength=len(texts) * n_classes).reshape(-1, n_classes)


@cache
def _class_of_code_point() -> np.ndarray:
    class_by_category = {
        "Lu": "capital",
        "Lt": "capital",
        "L": "letter",
        "M": "letter",
        "N": "digit",
        "Z": "space",
    }
    class_by_category |= {"P": "punctuation", "S": "symbol", "C": "other"}

    @cache
    def get_class_index(category: str) -> int:
        return CHARACTER_CLASSES.index(
            class_by_category.get(category) or class_by_category[category[0]]
        )

    classes = np.fromiter(
        map(
            get_class_index,
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1))),
        ),
        np.uint8,
    )
    for name, characters in {
        "space": "\t",
        "line_break": "\n\v\f\r",
        "stop": ".,。、，",
        "symbol": "#*%&@\\",
    }.items():
        classes[list(map(ord, characters))] = CHARACTER_CLASSES.index(name)
    return classes
