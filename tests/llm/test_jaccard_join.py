"""Tests for the banded LSH Jaccard join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from tamiz.llm import jaccard_join, joins, queries
from tamiz.llm.cliques import find_cliques
from tamiz.llm.jaccard_join import (
    JaccardJoin,
    choose_bands,
    drop_near_duplicates,
    sketch,
)
from tamiz.runtime import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words


def _expected_similar_pairs(
    texts: dict[int, str | None],
) -> dict[tuple[int, int], float]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = [word.lower() for word in split_words(text)]
        shingle_sets[doc_id] = {
            hash(tuple(words[i : i + 5])) for i in range(max(1, len(words) - 4))
        }
    similarities = {}
    for (a, left), (b, right) in combinations(sorted(shingle_sets.items()), 2):
        if 0.8 <= len(left) / len(right) <= 1.25 and (n_shared := len(left & right)):
            similarities[a, b] = n_shared / (len(left) + len(right) - n_shared)
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def _expected_duplicate_groups(
    texts: dict[int, str | None],
) -> list[tuple[int, int, int]]:
    edges = _expected_similar_pairs(texts)
    component_ids = {doc_id: doc_id for doc_id in texts}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    return [
        (doc_id, component_ids[doc_id], degrees[doc_id]) for doc_id in sorted(texts)
    ]


def _make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def test_bands_reach_target_recall_at_threshold():
    n_bands, n_rows = choose_bands(0.8, 0.999, 160)
    assert (n_bands, n_rows) == (23, 6) and choose_bands(1.0, 0.9, 8) == (1, 8)
    # Each pair shares 40 of its 50 shingles.
    texts = pa.array(
        _make_numbered_words(100 * pair + offset, 100 * pair + offset + 49)
        for pair in range(3000)
        for offset in (0, 5)
    )
    buckets = sketch(texts, 5, n_bands, n_rows)[2]
    collisions = buckets[::2] == buckets[1::2]
    assert (
        collisions.mean() == approx(0.8**6, abs=0.01)
        and collisions.any(axis=1).mean() >= 0.997
    )
    assert len(np.unique(buckets[::2])) == buckets[::2].size
    with pytest.raises(ValueError, match="can't reach"):
        choose_bands(0.01, 0.999, 16)


def test_tiled_verification_of_near_duplicates_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_DOCS", 16)
    monkeypatch.setattr(joins, "HOT_ROWS", 10)
    rng = np.random.default_rng(0)
    words = generate_text(1, 200).split()
    edited = [
        " ".join("other" if rng.random() < 0.012 else word for word in words)
        for _ in range(80)
    ]
    chain = [_make_numbered_words(5 * step, 5 * step + 49) for step in range(8)]
    boilerplate = [
        f"{generate_text(2, 100)} {generate_text(seed, 20)}" for seed in range(10, 40)
    ]
    texts = dict(
        zip(
            rng.permutation(500).tolist(),
            [*edited, *edited[:1] * 40, *chain, *boilerplate],
        )
    )

    similarity_join = JaccardJoin.of(documents(spark, texts.items()))
    actual = similarity_join.classes().collect()
    assert sorted(row[:3] for row in actual) == _expected_duplicate_groups(texts)
    representatives = {row.representative: texts[row.representative] for row in actual}
    pairs = similarity_join.pairs().collect()
    assert {(a, b): similarity for a, b, similarity in pairs} == approx(
        _expected_similar_pairs(representatives)
    )
    assert len(set(pairs)) == len(pairs)


def test_clique_excludes_members_whose_pairwise_similarity_could_fall_below_threshold(
    spark,
):
    def make_member_row(doc_id: int, n_missing: int, n_extra: int) -> tuple:
        ngrams = np.r_[n_missing:90, 1000 * doc_id : 1000 * doc_id + n_extra].astype(
            "<u8"
        )
        return doc_id, 2, ngrams.tobytes(), 1, 12, 3

    # Two sets that each replace 5 of the centre's 90 n-grams have a Jaccard similarity of at least 80/100.
    deltas = [*[(0, 1)] * 6, (5, 5), (9, 0), (0, 11), (5, 6), (10, 0), (0, 12)]
    rows = [make_member_row(doc_id, *delta) for doc_id, delta in enumerate(deltas, 1)]
    schema = "doc_id bigint, copies bigint, ngrams binary, leader bigint, n_docs bigint, n_blocks int"
    cliques_df = find_cliques(create_local_dataframe(spark, rows, schema), 0.8)
    assert sorted(cliques_df.collect()) == [(doc_id, 1, 16) for doc_id in range(1, 10)]


def test_large_near_duplicate_clique_is_compared_only_with_outliers(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_DOCS", 8)
    original_tiles = JaccardJoin._tiles
    captured_tiles = []
    monkeypatch.setattr(
        JaccardJoin,
        "_tiles",
        lambda join: captured_tiles.append(original_tiles(join)) or captured_tiles[-1],
    )
    page = generate_text(1, 150)
    outliers = [f"{page} {generate_text(seed, 25 + 3 * seed)}" for seed in range(2, 7)]
    texts = dict(
        enumerate([*(f"{page} visit {i}" for i in range(400)), *outliers, page, page])
    )

    actual = JaccardJoin.of(documents(spark, texts.items())).classes().collect()
    assert sorted(row[:3] for row in actual) == _expected_duplicate_groups(texts)
    # Comparing all 51 blocks with each other would take 51 rows per document.
    assert captured_tiles[0].count() < 2 * len(texts)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 90_000)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                " ONE ",
                "one two",
                "a b c d e",
                "A  b\nc d e",
                long_text,
                f"{long_text} end",
                long_text[:200_000],
            ]
        )
    )
    docs_df = documents(spark, [*texts.items(), (4, "one"), (None, "one")])
    expected = _expected_duplicate_groups(texts)
    assert (
        sorted(row[:3] for row in JaccardJoin.of(docs_df).classes().collect())
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [4, None, *{component_id for _, component_id, _ in expected}]
    )
    assert JaccardJoin.of(documents(spark, [])).classes().count() == 0


def test_near_duplicate_query_matches_brute_force(spark, data_dir):
    texts = (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )
    assert sorted(
        row[:3] for row in queries.near_duplicate_classes(spark, data_dir).collect()
    ) == _expected_duplicate_groups(texts)
