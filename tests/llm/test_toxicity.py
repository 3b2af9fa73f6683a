"""Tests for maximal segment search against brute force, and for the toxicity model on held-out documents."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from tamiz.llm.queries import toxicity_scores
from tamiz.llm.toxicity import (
    ToxicityModel,
    max_segment_scores,
    fit_gumbel_tail,
    maximal_segments,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, labels, generate_text
from tests.support import area_under_curve, to_indexed_pandas

# Synthetic insults that share a single stem.
INSULTS = ["zorgle", "zorgish", "zorgface", "zorgo"]


def _brute_force_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int, int]]:
    """Find the highest-scoring positive segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [
        (sum(scores[i:j]), i - j, i, j)
        for i in range(start, end)
        for j in range(i + 1, end + 1)
    ]
    total, _, i, j = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *_brute_force_segments(scores, start, i),
        (i, j, total),
        *_brute_force_segments(scores, j, end),
    ]


@given(st.lists(st.lists(st.integers(-6, 5), max_size=25), min_size=1, max_size=4))
def test_maximal_segments_match_brute_force(sequences):
    expected = [_brute_force_segments(scores, 0, len(scores)) for scores in sequences]
    assert [maximal_segments(np.array(scores, int)) for scores in sequences] == expected
    max_scores = max_segment_scores(
        np.array(sum(sequences, []), int),
        np.array([len(scores) for scores in sequences]),
    )
    assert max_scores.tolist() == [
        max((total for *_, total in segments), default=0) for segments in expected
    ]


def test_gumbel_tail_fit_recovers_parameters():
    rng = np.random.default_rng(1)
    n_words = rng.integers(100, 5000, 40_000)
    max_scores = (np.log(0.05 * n_words) + rng.gumbel(size=len(n_words))) / 1.5
    assert fit_gumbel_tail(max_scores, n_words) == approx((1.5, np.log(0.05)), rel=0.08)


@pytest.fixture(scope="module")
def model(spark):
    toxic_texts = [
        f"{generate_text(seed, 40)} {INSULTS[seed % 4]} {generate_text(-seed, 20)} {INSULTS[seed % 3]}"
        for seed in range(1, 61)
    ]
    # Many near-duplicates of one toxic text must not cause its benign word to be learned as toxic.
    near_duplicates = [
        f"{generate_text(999, 150)} zorgo bystander {i}" for i in range(60)
    ]
    texts = [
        *toxic_texts,
        *near_duplicates,
        *(generate_text(seed, 60) for seed in range(100, 400)),
        *EDGE_CASE_TEXTS,
    ]
    label_rows = [(doc_id, int(doc_id < 120)) for doc_id in range(len(texts))] + [
        (None, 1),
        (0, 1),
        (200, None),
        (201, 1),
    ]
    return ToxicityModel.fit(
        documents(spark, enumerate(texts)), labels(spark, label_rows)
    )


def test_locates_each_toxic_passage_in_long_text(spark, model):
    texts = [
        f"{generate_text(1000, 9000)} Zorgle, you zorgface! {generate_text(1001, 9000)} ZORGISH zorgo",
        f"{generate_text(1002, 50)} zorgling",
        f"{generate_text(1003, 18_000)} bystander",
    ]
    actual = sorted(model.score(documents(spark, enumerate(texts))).collect())
    assert [
        (passage.first_word, passage.n_words) for passage in actual[0].passages
    ] == [(9000, 3), (18_003, 2)]
    assert [row.score >= 0.7 for row in actual] == [True, True, False] and not actual[
        2
    ].passages


def test_reloaded_model_returns_same_passages_and_character_offsets(
    spark, model, tmp_path
):
    text = f"\n 😀 né\u00a0vi  {generate_text(1000, 50)}\r\n Zorgle,\t you zorgface! {generate_text(1001, 50)}"
    model.save(spark, f"{tmp_path}/model.json")
    actual = (
        ToxicityModel.load(spark, f"{tmp_path}/model.json")
        .score(documents(spark, [(1, text)]))
        .first()
    )
    assert actual == model.score(documents(spark, [(1, text)])).first()
    assert [text[passage.start :][: passage.length] for passage in actual.passages] == [
        "Zorgle,\t you zorgface!"
    ]


def test_handles_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (4, "one")]
    actual = model.score(documents(spark, rows)).collect()
    assert len(actual) == len(rows) and all(
        0 <= row.score < 0.2 and not row.passages for row in actual
    )
    assert len({row.score for row in actual if row.doc_id in (None, 0, 1, 4)}) == 1

    empty_df = documents(spark, [])
    untrained_model = ToxicityModel.fit(empty_df, labels(spark, []))
    assert untrained_model.score(empty_df).count() == 0
    assert {
        row.score for row in untrained_model.score(documents(spark, rows)).collect()
    } == {0.5}


def test_classifies_held_out_documents_accurately(spark, large_dir):
    actual = to_indexed_pandas(toxicity_scores(spark, large_dir))
    assert (
        len(actual) == 10_000
        and actual.score.between(0, 1).all()
        and (actual.predicted == (actual.score >= 0.7)).all()
    )
    test_pdf = actual[actual.held_out].join(
        pd.read_parquet(f"{large_dir}/labels.parquet").set_index("doc_id"), how="inner"
    )
    assert area_under_curve(test_pdf.toxic, test_pdf.score) >= 0.96
    assert (
        test_pdf.predicted[test_pdf.toxic == 1].mean() >= 0.9
        and test_pdf.predicted[test_pdf.toxic == 0].mean() <= 0.005
    )
