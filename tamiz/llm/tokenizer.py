"""Apply a byte-level BPE tokenizer from the `tokenizers` library to Arrow columns."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tamiz.llm.texts import byte_strings, split_bytes, flatten_bytes, lengths_to_offsets

DEFAULT_FILE = "byte_bpe_50k.json"

# Memory limit for each task's cache of token ids by word.
MEMO_BYTES = 48 << 20

_WORDS_PER_CALL = 512


class Vocabulary:
    """A tokenizer definition and its mapping from token ids to bytes."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _require_byte_level(config)
        # Byte-level vocabularies map printable bytes to themselves, and the rest to code points starting at 256.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != 32
        ]
        non_printable = [byte for byte in range(256) if byte not in printable]
        code_point_to_byte = dict(enumerate(non_printable, 256))
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        bpe_tokens = {
            token_id: token
            for token, token_id in config["model"]["vocab"].items()
            if token_id not in added_tokens
        }
        id_to_bytes = added_tokens | {
            token_id: token.translate(code_point_to_byte).encode("latin-1")
            for token_id, token in bpe_tokens.items()
        }
        self.definition = definition
        self.spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )
        self.widths = pc.binary_length(self.spellings).to_numpy()
        self.id_type = np.min_scalar_type(max(id_to_bytes))

    @classmethod
    def broadcast(cls, spark: SparkSession, path: str | None = None) -> Broadcast:
        """Load and broadcast a tokenizer file. Defaults to `DEFAULT_FILE` in $TOKENIZER_DIR."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        return spark.sparkContext.broadcast(cls(file.read_text(encoding="utf-8")))

    def positions(self, ids: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the token boundaries in the decoded text."""
        return lengths_to_offsets(self.widths.take(ids))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        unknown_indices = np.flatnonzero((ids < 0) | (ids >= len(self.widths)))
        ids = np.delete(ids, unknown_indices)
        offsets = offsets - np.searchsorted(unknown_indices, offsets)
        data, byte_offsets = flatten_bytes(self.spellings.take(ids))
        raw_texts = byte_strings(split_bytes(data, byte_offsets[offsets], pa.binary()))
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )


class Encoder:
    """Produces the same ids as the `tokenizers` library, caching by word to avoid repeated tokenization."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        data, offsets = flatten_bytes(texts)
        boundaries = word_boundaries(data, offsets)
        words = split_bytes(data, boundaries).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        ids = pa.concat_arrays([self._ids, self._ask_library(new_words)])
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= MEMO_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _ask_library(self, words: pa.Array) -> pa.ListArray:
        strings = words.to_numpy(zero_copy_only=False).tolist()
        token_ids = []
        for start in range(0, len(strings), _WORDS_PER_CALL):
            chunk = strings[start : start + _WORDS_PER_CALL]
            token_ids += self._tokenizer.encode_batch_fast(
                [chunk], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(token_ids, np.int32)
        offsets = np.searchsorted(
            self.vocabulary.positions(ids), flatten_bytes(words)[1]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries, plus offsets where a text can be split without changing its token ids.

    The byte-level split pattern has no lookbehind, and no match spans from visible text into whitespace,
    or from a letter into a full stop or comma. The two sides of such a boundary can be encoded independently.
    """
    prev_byte, next_byte = data[:-1], data[1:]
    is_visible = prev_byte > 32
    # Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
    penultimate_byte = data[:-2]
    is_visible[1:] &= (
        (penultimate_byte != 0xC2)
        & (penultimate_byte != 0x80)
        & (penultimate_byte != 0x81)
        & (penultimate_byte != 0x9A)
    )
    is_letter = (prev_byte | 32) - np.uint8(97) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible & ((next_byte == 32) | (next_byte == 10))) | (
        is_letter & ((next_byte == 44) | (next_byte == 46))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        not uses_byte_level_regex
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or model.get("dropout")
    ):
        raise ValueError(
            "The tokenizer must be a byte-level BPE without normaliser, prefix space or dropout."
        )
    for token in config["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
        ):
            raise ValueError(
                f"The added token {token['content']!r} reaches across words."
            )
