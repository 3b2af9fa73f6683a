"""Tests for token ids against the tokenizers library, and round-trip tests for the range coder and token files."""

import os
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tamiz.llm import chunked_bpe, joins, queries, range_coder, token_files, tokenizer
from tamiz.llm.tokenizer import Encoder, Vocabulary
from tamiz.runtime import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    library_tokenizer,
    generate_text,
    sha256,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\r\t.,'aZ7é日😀\u00a0\u2003\u0085\u3000\x1c",
    "  ",
    "'ll",
    "'s",
    "ing",
    " the",
    "<|endoftext|>",
    "<|",
]
EMPTY_TOKEN_CACHE = pa.array(
    [], pa.struct({"digest": pa.binary(), "ids": pa.list_(pa.int32())})
)


def _read_tokenizer_definition(filename: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Vocabulary(_read_tokenizer_definition(tokenizer.DEFAULT_FILE)))


@settings(deadline=None, max_examples=150)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=0, max_size=60).map(
            lambda fragments: "".join(fragments) * 4
        ),
        max_size=4,
    )
)
def test_direct_and_chunked_encoding_match_library_ids(encoder, texts):
    column = pa.array(texts, pa.string())
    expected = [library_ids(text) for text in texts]
    assert encoder.encode(column).to_pylist() == expected
    for chunk_bytes in (3, 24):
        assert (
            chunked_bpe.join_chunks(
                column, EMPTY_TOKEN_CACHE, encoder, chunk_bytes
            ).to_pylist()
            == expected
        )


def test_full_cache_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMO_BYTES", 0)
    assert encoder.encode(pa.array([generate_text(1, 300)])).to_pylist() == [
        library_ids(generate_text(1, 300))
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(_read_tokenizer_definition("word_bpe_49k.json"))


def test_chunk_boundaries_are_content_defined():
    passage = generate_text(1, 2000)
    chunks, counts = chunked_bpe.split_chunks(
        pa.array(
            [f"{generate_text(2, 33)} {passage}", f"{passage} {generate_text(3, 9)}"]
        ),
        256,
    )
    first_chunks = set(chunks[: counts[0]].to_pylist())
    second_chunks = set(chunks[counts[0] :].to_pylist())
    assert sum(map(len, first_chunks & second_chunks)) >= 0.85 * len(passage)


def test_encodes_shared_passage_once(spark, monkeypatch):
    encoded_bytes = spark.sparkContext.accumulator(0)

    class CountingEncoder(Encoder):
        def encode(self, texts):
            encoded_bytes.add(sum(len(text.encode()) for text in texts.to_pylist()))
            return super().encode(texts)

    monkeypatch.setattr(chunked_bpe, "Encoder", CountingEncoder)
    monkeypatch.setattr(joins, "HOT_ROWS", 7)
    texts = [
        f"{generate_text(seed, seed)}{generate_text(0, 3000)}" for seed in range(1, 41)
    ]
    actual = dict(chunked_bpe.encode(documents(spark, enumerate(texts))).collect())
    assert actual == dict(enumerate(map(library_ids, texts)))
    assert len(texts[0]) <= encoded_bytes.value <= 0.2 * sum(map(len, texts))


def test_encodes_and_decodes_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, generate_text(1, 400))] * 3,
        (20, generate_text(2, 400)),
        (None, generate_text(1, 60_000)),
    ]
    actual = chunked_bpe.decode(chunked_bpe.encode(documents(spark, rows))).collect()
    expected = [(doc_id, library_ids(text), text or "") for doc_id, text in rows]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert chunked_bpe.decode(chunked_bpe.encode(documents(spark, []))).count() == 0


def test_decoding_invalid_ids_matches_library(spark):
    id_lists = [
        library_ids("😀")[:1],
        [50256, 99_999, 40],
        library_ids("日本")[1:],
        list(range(300)),
        [],
    ]
    ids_df = with_conflicting_columns(
        create_local_dataframe(
            spark, zip([*id_lists, None, [None, -1, 40]]), "ids array<int>"
        )
    )
    expected = [
        library_tokenizer().decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert [row.text for row in chunked_bpe.decode(ids_df).collect()] == [
        *expected,
        "",
        "I",
    ]


@settings(deadline=None, max_examples=25)
@given(
    st.integers(0, 3000),
    st.sampled_from([1, 2, 300, range_coder.MAX_ALPHABET]),
    st.integers(1, 3000),
)
def test_range_coder_round_trip(n_ids, alphabet_size, period):
    ids = np.resize(
        np.random.default_rng(n_ids).integers(alphabet_size, size=period), n_ids
    )
    assert np.array_equal(
        range_coder.decompress(range_coder.compress(ids, alphabet_size)), ids
    )


def test_compression_approaches_entropy_for_each_context_order():
    rng = np.random.default_rng(0)
    a, b = rng.integers(16, size=(2, 100_000))
    # Keys are each stream's entropy in bits per id under a model of matching order; lower orders need more bits.
    streams = {
        4.0: a,
        2.0: np.column_stack([a, 16 + a]),
        8 / 3: np.column_stack([a, 16 + b, 32 + 16 * a + b]),
    }
    for (entropy, ids), tolerance_factor in zip(streams.items(), (1.1, 1.5, 1.6)):
        block = range_coder.compress(ids.ravel(), 50_257)
        assert np.array_equal(range_coder.decompress(block), ids.ravel())
        assert entropy <= 8 * len(block) / ids.size <= tolerance_factor * entropy


def test_rejects_corrupt_block():
    block = range_coder.compress(np.arange(2000) % 77, 100)
    # Simulate corruption with a single bit flip or truncation.
    for corrupt_block in (
        block[:40] + bytes([block[40] ^ 1]) + block[41:],
        block[:-9],
        b"",
    ):
        with pytest.raises(range_coder.CorruptBlockError):
            range_coder.decompress(corrupt_block)


def test_token_files_store_edge_case_rows_in_order_in_independent_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "PART_BYTES", 20_000)
    rows = [
        (None, "first"),
        (-5, "x"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "twice")] * 2,
    ]
    rows += [(2**40 + seed, generate_text(seed, 150)) for seed in range(30)]
    token_files.write_tokens(
        documents(spark, rows[::-1]), f"{tmp_path}/odd", block_ids=2000
    )
    actual = (
        token_files.read_tokens(spark, f"{tmp_path}/odd").orderBy("start").collect()
    )
    expected = [[*library_ids(text), 0] for _, text in rows]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [len(ids) for ids in expected]
    ).tolist()

    blocks = pd.read_parquet(tmp_path / "odd/blocks").sort_values(["part", "offset"])
    assert 1 < blocks.part.nunique() < len(blocks)
    assert np.concatenate(
        [range_coder.decompress(block) for block in blocks.payload]
    ).tolist() == sum(expected, [])

    token_range = actual[20].start + 1, actual[30].start
    assert (
        token_files.read_tokens(spark, f"{tmp_path}/odd", token_range)
        .orderBy("start")
        .collect()
        == actual[20:30]
    )
    assert token_files.read_tokens(spark, f"{tmp_path}/odd", (2**40, 2**41)).isEmpty()

    token_files.write_tokens(documents(spark, []), f"{tmp_path}/empty")
    assert token_files.read_tokens(spark, f"{tmp_path}/empty").count() == 0


def test_query_checksums_match_library_ids(spark, data_dir):
    texts = (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
    )
    ids_by_doc = texts.map(library_ids)
    expected_digests = zip(
        texts.index,
        ids_by_doc.map(len),
        (sha256(",".join(map(str, ids))) for ids in ids_by_doc),
        texts.map(sha256),
    )
    assert sorted(queries.bpe_round_trip(spark, data_dir).collect()) == list(
        expected_digests
    )

    lengths = ids_by_doc.map(len) + 1
    checksums = (zlib.crc32(np.array([*ids, 0], "<u4")) for ids in ids_by_doc)
    expected_spans = zip(texts.index, lengths.cumsum() - lengths, lengths, checksums)
    assert sorted(queries.token_stream(spark, data_dir).collect()) == list(
        expected_spans
    )
