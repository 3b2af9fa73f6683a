"""Tests for the cuckoo filter, and for line deduplication against a Python reference across inserts and deletes."""

import random
from collections import Counter

import numpy as np
import pytest

from tamiz.llm import joins, line_dedup, queries, restatements
from tamiz.llm.cuckoo import CuckooFilter
from tamiz.llm.line_dedup import LineIndex, deduplicate_lines
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, run_duckdb
from tests.support import assert_same_rows


def _normalize_line(line: str) -> str:
    return line.encode().strip().lower().decode()


def _expected_row_counts(rows: list[tuple], indexed_rows: list[tuple]) -> Counter:
    doc_ids_by_line = {}
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n") if doc_id is not None else ():
            doc_ids_by_line.setdefault(_normalize_line(line), set()).add(doc_id)
    owner_by_line = {
        key: min(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 10 and len(ids) > 1
    }
    row_counts = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or owner_by_line.get(_normalize_line(line), doc_id) == doc_id
        ]
        row_counts[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return row_counts


def _collect_row_counts(df) -> Counter:
    return Counter(
        map(tuple, df.select("doc_id", "text", "n_lines", "n_dropped").collect())
    )


@pytest.mark.parametrize("capacity", [7000, 3000, 0])
def test_cuckoo_filter_has_no_false_negatives_and_supports_removal(capacity):
    members, removed, non_members = np.split(
        np.random.default_rng(0).integers(2**64, size=57_000, dtype=np.uint64),
        [4000, 7000],
    )
    cuckoo_filter = CuckooFilter.with_capacity(capacity)
    cuckoo_filter.insert(members)
    cuckoo_filter.insert(removed)
    assert cuckoo_filter.contains(removed).all() and (
        len(cuckoo_filter.stash) == 0
    ) == (capacity == 7000)

    restored_filter = CuckooFilter.from_bytes(cuckoo_filter.to_bytes())
    restored_filter.remove(removed)
    assert restored_filter.contains(members).all()
    assert (
        capacity == 0
        or restored_filter.contains(np.append(removed, non_members)).mean() < 1 / 2000
    )
    restored_filter.remove(members)
    assert restored_filter.to_bytes() == CuckooFilter.with_capacity(capacity).to_bytes()


def test_handles_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PROBE_ROWS", 1000)
    monkeypatch.setattr(joins, "HOT_ROWS", 10)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Shared line one\nShared line one\nonly here, twice\nonly here, twice\nnine char\nÉÉÉÉÉÉÉÉÉÉ",
        "\t SHARED LINE ONE\r\nnine char\néééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n\u00a0Shared line one\nshared line one\n",
        *(f"shared line one\n{generate_text(seed, 10)}" for seed in range(50)),
        generate_text(1, 60_000, 4),
        generate_text(1, 90_000, 4),
    ]
    rows = [
        *enumerate(texts),
        (19, texts[19]),
        (19, "another text\nshared line one"),
        (None, texts[18]),
    ]
    docs_df = documents(spark, rows)
    result_df = deduplicate_lines(docs_df)
    assert result_df.columns == [
        *docs_df.columns,
        "n_lines",
        "n_dropped",
    ] and _collect_row_counts(result_df) == _expected_row_counts(rows, rows)
    assert deduplicate_lines(documents(spark, [])).count() == 0


def test_index_reflects_remaining_documents_after_inserts_and_deletes(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (doc_id, "\n".join(f"line number {rng.randrange(200)}" for _ in range(6)))
        for doc_id in range(60)
    ]
    docs_df = documents(spark, rows)
    initial_index = (
        LineIndex.empty(spark)
        .insert(docs_df.where("doc_id >= 10"))
        .save(f"{tmp_path}/first")
    )
    updated_index = initial_index.insert(docs_df.where("doc_id < 20"))
    assert updated_index.capacity == initial_index.capacity and _collect_row_counts(
        updated_index.deduplicate(docs_df)
    ) == _expected_row_counts(rows, rows)

    reverted_index = updated_index.delete(docs_df.where("doc_id < 10")).save(
        f"{tmp_path}/undone"
    )
    assert sorted(reverted_index.counts.collect()) == sorted(
        initial_index.counts.collect()
    )
    assert _collect_row_counts(
        reverted_index.deduplicate(docs_df)
    ) == _expected_row_counts(rows, rows[10:])
    filters = [
        CuckooFilter.from_bytes(bytes(row.filter))
        for row in reverted_index.filters.collect()
    ]
    assert (
        sum(np.count_nonzero(shard.buckets) + len(shard.stash) for shard in filters)
        == initial_index.n_repeated
        < updated_index.n_repeated
    )


def test_query_matches_duckdb_reference(spark, data_dir):
    expected = run_duckdb(restatements.DEDUPLICATED_LINES, data_dir)
    assert_same_rows(queries.deduplicated_lines(spark, data_dir).toArrow(), expected)
