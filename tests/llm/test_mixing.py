"""Tests for Poisson resampling against the distribution's definition and the target source weights."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from tamiz import runtime
from tamiz.llm import joins
from tamiz.llm.mixing import mix_sources, poisson_quantile, repetition_rates
from tamiz.llm.queries import source_mixture
from tamiz.runtime import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import physical_plan


@pytest.fixture(scope="module")
def corpus(spark):
    source_expr = (
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('x', 1 + id % 7) AS text", source_expr
    )


def test_poisson_quantile_matches_inverse_cdf_at_small_and_large_rates(spark):
    cases = [
        (rate, level)
        for rate in (0.01, 1.0, 7.5, 499.0, 500.0, 2e4)
        for level in (1e-9, 0.1, 0.5, 0.99, 1 - 1e-9)
    ]
    cases_df = create_local_dataframe(
        spark, [*cases, (0.0, 0.999)], "rate double, level double"
    )
    *counts, zero_rate_count = (
        row[0]
        for row in cases_df.selectExpr(poisson_quantile("rate", "level")).collect()
    )
    assert zero_rate_count == 0
    for (rate, level), count in zip(cases, counts):
        pmf = [
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
            for k in range(int(2 * rate) + 60)
        ]
        assert count == np.cumsum(pmf).searchsorted(level)


def test_mixture_matches_target_weights_with_poisson_counts_in_random_order(corpus):
    mixed_pdf = mix_sources(
        corpus, {"web": 1, "books": 2, None: 1, "absent": 9}, epochs=2
    ).toPandas()
    source_sizes = (
        mixed_pdf.text.str.len().groupby(mixed_pdf.source.fillna("none")).sum()
    )
    assert source_sizes.to_dict() == approx(
        {"web": 40_000, "books": 80_000, "none": 40_000}, rel=0.04
    )
    copy_counts = mixed_pdf.doc_id.value_counts().reindex(
        range(8, 20_000, 10), fill_value=0
    )
    assert (copy_counts.mean(), copy_counts.var()) == approx((5, 5), rel=0.1)
    assert (
        mixed_pdf.groupby("doc_id")["copy"]
        .max()
        .add(1)
        .equals(mixed_pdf.groupby("doc_id").size())
    )
    assert (
        mixed_pdf.shuffle_key.is_monotonic_increasing
        and (mixed_pdf.doc_id.diff() == 0).mean() < 0.001
    )
    assert abs(np.corrcoef(mixed_pdf.index, mixed_pdf.doc_id)[0, 1]) < 0.02


def test_mixture_depends_on_seed_but_not_partitioning_or_join_strategy(
    corpus, monkeypatch
):
    expected = mix_sources(corpus).collect()
    assert mix_sources(corpus, seed=1).collect() != expected
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_ROWS", 3000)
    assert mix_sources(corpus.repartition(3)).collect() == expected


def test_temperature_flattens_source_distribution(corpus):
    rates = (
        repetition_rates(corpus, temperature=2, size="1").toPandas().set_index("source")
    )
    assert rates.share["web"] / rates.share["books"] == approx(math.sqrt(7 / 2))
    assert (rates.rate * rates["size"]).sum() == approx(20_000)


def test_upsamples_single_document_source_to_target_weight(corpus):
    docs_df = corpus.selectExpr(
        "doc_id", "text", "IF(doc_id = 0, 'lone', source) AS source"
    )
    copy_indices = sorted(
        row.copy for row in mix_sources(docs_df, {"lone": 1}, size="1").collect()
    )
    assert copy_indices == list(range(len(copy_indices))) and len(
        copy_indices
    ) == approx(20_000, rel=0.03)


def test_handles_edge_case_rows(spark):
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "x", "a"),
        (4, "one", "a"),
        (99, "", "b"),
    ]
    docs_df = documents(spark, rows, ", source string")
    mixed_df = mix_sources(docs_df, epochs=30)
    assert mixed_df.columns == [*docs_df.columns, "shuffle_key"]
    actual = mixed_df.collect()
    assert {(row.doc_id, row.text, row.source) for row in actual} == set(rows[:-1])
    assert {row.rate for row in actual} == {"extra"}
    assert set(Counter(row.copy for row in actual if row.doc_id == 4).values()) == {2}
    assert (
        mix_sources(docs_df.limit(0)).count() == 0
        and mix_sources(docs_df, {}).count() == 0
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs_df, {"a": -1})


def test_query_uses_no_python_udfs(spark, tiny_dir):
    assert not re.search(
        "Python|Arrow|Pandas", physical_plan(source_mixture(spark, tiny_dir))
    )
