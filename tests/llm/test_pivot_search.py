"""Tests for pivot-based top-k search against brute-force scoring of all pairs."""

import numpy as np
import pyarrow as pa

from tamiz.functions.vectors import to_column
from tamiz.llm import pivot_search, queries, restatements
from tamiz.llm.pivot_search import (
    farthest_first,
    pivot_distances,
    quantize,
    search_block,
    top_k,
)
from tamiz.runtime import create_local_dataframe
from tests.llm.support import run_duckdb, with_conflicting_columns
from tests.support import assert_same_rows


def _brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], x)), candidate_id)
            for candidate_id, x in vectors.items()
            if candidate_id != query_id
        ]
        rows += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def test_bounds_prune_most_candidates_at_low_intrinsic_dimension():
    rng = np.random.default_rng(0)
    x = np.floor(rng.normal(size=(5000, 3)) @ rng.normal(0, 40, (3, 32))).astype(
        np.int64
    )
    columns = [
        np.arange(len(x)),
        to_column(x),
        to_column(pivot_distances(x, farthest_first(x, 16))),
    ]
    table = pa.table(columns, ["vec_id", "vector", "distances"])
    actual, n_scored = search_block(table[:10], table, 5)
    expected = _brute_force_top_k(dict(enumerate(x.tolist())), range(10), 5)
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        (query_id, candidate_id, score) for query_id, _, candidate_id, score in expected
    ]
    assert n_scored <= 0.05 * 10 * len(x)


def test_top_k_matches_brute_force_with_multiple_blocks_and_many_ties(
    spark, monkeypatch
):
    monkeypatch.setattr(pivot_search, "BLOCK_NUMBERS", 1000)
    x = np.random.default_rng(1).integers(-3, 4, (300, 4))
    x[::3] = x[0]
    vectors = dict(enumerate(x.tolist()))
    vectors_df = create_local_dataframe(
        spark, vectors.items(), "vec_id bigint, vector array<bigint>"
    )
    assert sorted(
        top_k(vectors_df, vectors_df.where("vec_id % 2 = 0"), 5, n_pivots=6).collect()
    ) == _brute_force_top_k(vectors, range(0, 300, 2), 5)


def test_handles_edge_case_rows(spark):
    valid_embeddings = {
        -50: [0.5, -0.001],
        1: [],
        2: [0.0, 0.0],
        3: [1.0],
        4: [1.0, 2.0, 3.0],
        5: [2.0**22, 1.0],
        6: [2.0**22, 1.5],
    }
    invalid_rows = [
        (7, None),
        (8, [None, 1.0]),
        (9, [np.nan]),
        (10, [-np.inf]),
        (11, [1e30]),
        (None, [9.0]),
    ]
    rows = [*valid_embeddings.items(), (3, [1.0]), (4, [7.0]), *invalid_rows]
    vectors_df = quantize(
        with_conflicting_columns(
            create_local_dataframe(spark, rows, "vec_id bigint, embedding array<float>")
        )
    )
    vectors = {
        vec_id: [int(256 * x // 1) for x in embedding]
        for vec_id, embedding in valid_embeddings.items()
    }
    assert sorted(
        top_k(with_conflicting_columns(vectors_df), vectors_df, 10).collect()
    ) == _brute_force_top_k(vectors, vectors, 10)
    assert (
        top_k(vectors_df.limit(0), vectors_df).count()
        == top_k(vectors_df.where("vec_id = 3"), vectors_df.where("vec_id = 3")).count()
        == 0
    )


def test_query_matches_duckdb_reference(spark, large_dir):
    expected = run_duckdb(restatements.NEAREST_VECTORS, large_dir)
    assert_same_rows(queries.nearest_vectors(spark, large_dir).toArrow(), expected)
