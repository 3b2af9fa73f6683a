"""Tests for the quality rules against a Python reference, and for both filters on synthetic and held-out data."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from tamiz.llm import queries
from tamiz.llm.quality_ranker import (
    Ranker,
    drop_low_quality,
    preference_pairs,
    score_quality,
)
from tamiz.llm.quality_rules import (
    QualityThresholds,
    References,
    apply_rules,
    jensen_shannon,
)
from tamiz.runtime import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    generate_text,
    split_words,
)
from tests.support import area_under_curve, to_indexed_pandas

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def _generate_low_quality_text(seed: int, n_words: int = 300) -> str:
    """Generate synthetic low-quality text that is all uppercase, symbol-heavy or stripped of stop words."""
    text = generate_text(seed, n_words)
    return [
        text.upper(),
        text.replace(" ", "### "),
        re.sub(r"\b(the|of|and|to|a) ", "", text),
    ][seed % 3]


def _expected_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    metrics = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *metrics,
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_jensen_shannon_distance():
    actual = jensen_shannon(
        np.array([[2, 2, 0], [0, 0, 5], [4, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert actual == approx([0, 1, np.sqrt(1.5 - 0.75 * np.log2(3))])


def test_computes_base_metrics_for_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c",
        "a b c",
        "a b\n \n \na b\na b\r\na b",
        generate_text(1, 50),
        generate_text(2, 30) * 3,
        generate_text(3, 90_000),
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)] + [
        (None, "x y", "en"),
        (4, "one", "en"),
    ]
    actual = (
        apply_rules(documents(spark, rows, ", lang string"))
        .select("doc_id", *BASE_METRIC_COLUMNS, "kept", "word_distance")
        .collect()
    )
    expected = [
        (
            doc_id,
            *_expected_base_metrics(text),
            not _expected_base_metrics(text)[-1],
            None,
        )
        for doc_id, text, _ in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert apply_rules(documents(spark, [], ", lang string")).count() == 0


def test_evaluates_texts_against_nearest_language_reference(spark, tmp_path):
    char_mapping = str.maketrans("theofand", "kirumesz")
    rows = [(seed, generate_text(seed, 50 + 9 * seed), "aa") for seed in range(40)]
    rows += [
        (seed, generate_text(seed, 200).translate(char_mapping), "bb")
        for seed in range(40, 60)
    ]
    rows += [
        (60, generate_text(60, 200).translate(char_mapping), None),
        *((seed, _generate_low_quality_text(seed), "aa") for seed in range(61, 70)),
    ]
    docs_df = documents(spark, rows, ", lang string")
    References.fit(docs_df).save(spark, f"{tmp_path}/references.json")
    references = References.load(spark, f"{tmp_path}/references.json")
    assert references.languages == ["aa", "bb"] and references.common_words[0][:3] == [
        "the",
        "of",
        "and",
    ]

    actual = to_indexed_pandas(apply_rules(docs_df, references))
    assert (
        actual.kept.tolist() == [True] * 61 + [False] * 9
        and not actual.base_failed.any()
    )
    assert actual.nearest_lang[:61].tolist() == ["aa"] * 40 + ["bb"] * 21
    assert to_indexed_pandas(
        apply_rules(
            docs_df, references, QualityThresholds(min_chars=10**6, min_words=10**6)
        )
    ).kept.all()


def test_rules_retain_high_quality_documents(spark, large_dir):
    actual = to_indexed_pandas(queries.quality_rule_results(spark, large_dir))
    texts = (
        pd.read_parquet(f"{large_dir}/documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
    )
    assert list(actual[BASE_METRIC_COLUMNS].itertuples(index=False, name=None)) == list(
        map(_expected_base_metrics, texts)
    )
    labeled_pdf = actual[~actual.base_failed].join(
        pd.read_parquet(f"{large_dir}/labels.parquet").set_index("doc_id")
    )
    pass_rates = labeled_pdf.groupby("quality").kept.mean()
    assert (
        pass_rates[1] >= 0.995
        and pass_rates[0] <= 0.05
        and not actual.kept[actual.base_failed].any()
    )


def test_ranker_recovers_strengths_from_pairwise_preferences(spark):
    def generate_partly_uppercase_text(seed: int, fraction: float) -> str:
        text = generate_text(seed, 150)
        return (
            text[: int(fraction * len(text))].upper()
            + text[int(fraction * len(text)) :]
        )

    rng = np.random.default_rng(0)
    train_fractions = rng.random(200)
    pairs = rng.integers(200, size=(3000, 2))
    first_wins = rng.random(len(pairs)) < 1 / (
        1 + np.exp(8 * (train_fractions[pairs[:, 0]] - train_fractions[pairs[:, 1]]))
    )
    pairs = [
        *np.where(first_wins[:, None], pairs, pairs[:, ::-1]).tolist(),
        [None, 1],
        [5, 999],
    ]
    docs_df = documents(
        spark,
        (
            (seed, generate_partly_uppercase_text(seed, fraction))
            for seed, fraction in enumerate(train_fractions)
        ),
    )
    ranker = Ranker.fit(
        docs_df, create_local_dataframe(spark, pairs, "winner bigint, loser bigint")
    )
    test_fractions = np.linspace(0, 1, 50)
    strengths = ranker.strength(
        pa.array(
            [
                generate_partly_uppercase_text(1000 + i, fraction)
                for i, fraction in enumerate(test_fractions)
            ]
        )
    )
    assert np.corrcoef(test_fractions, strengths)[0, 1] < -0.97 and np.polyfit(
        test_fractions, strengths, 1
    )[0] == approx(-8, rel=0.2)

    accepted = to_indexed_pandas(
        ranker.score(docs_df, quantile=0.25)
    ).accepted.to_numpy()
    assert (
        accepted.mean() == approx(0.75, abs=0.01)
        and accepted[train_fractions < 0.5].all()
    )


def test_builds_a_few_preference_pairs_per_sampled_document(spark):
    pairs = preference_pairs(
        labels(spark, ((doc_id, int(doc_id >= 7)) for doc_id in range(500))), 100
    ).toPandas()
    assert len(pairs.drop_duplicates()) == 200 and pairs.winner.nunique() == 100
    assert set(pairs.loser) == set(range(7)) and pairs.winner.min() >= 7


@pytest.fixture(scope="module")
def graded(spark):
    rows = [
        (
            seed,
            (
                _generate_low_quality_text(seed, 60 + seed)
                if seed % 4 == 0
                else generate_text(seed, 60 + seed)
            ),
        )
        for seed in range(240)
    ]
    return rows, labels(
        spark,
        [
            *((seed, int(seed % 4 > 0)) for seed in range(240) if seed % 5),
            (None, 0),
            (1, 1),
            (5, None),
        ],
    )


def test_threshold_is_a_quantile_over_all_documents(spark, graded):
    rows, labels_df = graded
    docs_df = documents(spark, rows)
    actual = to_indexed_pandas(score_quality(docs_df, labels_df, quantile=0.6))
    assert (
        actual.accepted.mean() == approx(0.4, abs=0.01)
        and (actual.accepted == (actual.score >= 0.7)).all()
    )

    filtered_df = drop_low_quality(
        documents(
            spark,
            [
                *rows,
                rows[1],
                (None, _generate_low_quality_text(1)),
                (None, generate_text(1, 99)),
                (2, _generate_low_quality_text(4)),
            ],
        ),
        labels_df,
    )
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [1, None, *(seed for seed in range(240) if seed % 4)]
    )


def test_scores_edge_case_rows(spark, graded):
    rows, labels_df = graded
    edge_case_rows = [*enumerate([*EDGE_CASE_TEXTS, generate_text(1, 90_000)], 1000)]
    actual = to_indexed_pandas(
        score_quality(documents(spark, rows + edge_case_rows), labels_df)
    )
    assert (
        len(actual) == len(rows + edge_case_rows)
        and actual.score.between(0, 1).all()
        and actual.score[1000] == actual.score[1001]
    )
    assert to_indexed_pandas(
        score_quality(documents(spark, edge_case_rows), labels(spark, [(1000, 0)]))
    ).accepted.all()
    assert score_quality(documents(spark, []), labels(spark, [])).count() == 0


def test_ranks_held_out_documents_accurately(spark, large_dir):
    actual = to_indexed_pandas(queries.quality_scores(spark, large_dir))
    assert len(actual) == 10_000 and (actual.predicted == (actual.score >= 0.7)).all()
    test_pdf = actual[actual.held_out].join(
        pd.read_parquet(f"{large_dir}/labels.parquet").set_index("doc_id"), how="inner"
    )
    assert (
        area_under_curve(test_pdf.quality, test_pdf.score) >= 0.999
        and (test_pdf.predicted == test_pdf.quality).mean() >= 0.995
    )
