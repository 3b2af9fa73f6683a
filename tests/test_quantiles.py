"""Tests for exact quantiles, grouped medians and running totals."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tamiz.operators import quantiles
from tamiz.operators.ordering import SortedGroups, grouped_median
from tamiz.plans.preprocessing import approx_quartile_bounds
from tamiz.runtime import create_local_dataframe
from tests.support import to_indexed_pandas, load

PROBABILITIES = (0, 0.25, 0.5, 0.9, 1)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e100, 1e100), min_size=1, max_size=30))
def test_quantiles_match_numpy_for_arbitrary_values(spark, values):
    df = create_local_dataframe(
        spark, [(value,) for value in [*values, None, np.nan, -np.inf]], "x double"
    )
    (summary,) = quantiles.summarize(df, ["x"], PROBABILITIES)
    assert summary.n == len(values) and summary.quantiles == approx(
        np.quantile(values, PROBABILITIES), rel=1e-9
    )


def test_quantiles_stay_exact_when_few_buckets_force_many_scans(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BUCKETS_PER_SCAN", 1)
    normal = np.random.default_rng(2).normal(size=20_001)
    values = {
        "signed": normal,
        "offset": 1e7 + normal,
        "tiny": 1e-30 * normal,
        "long_tailed": np.exp(12 * normal),
        "mostly_zero": np.where(np.abs(normal) < 1, 0, normal),
        "constant": np.full(len(normal), 0.1),
    }
    summaries = quantiles.summarize_columns(
        spark.createDataFrame(pa.table(values)), list(values), PROBABILITIES
    )
    for name, column in values.items():
        assert summaries[name].quantiles == approx(
            np.quantile(column, PROBABILITIES), rel=1e-12, abs=0
        )
        assert (summaries[name].mean, summaries[name].variance) == approx(
            (column.mean(), column.var())
        )
    assert (summaries["constant"].mean, summaries["constant"].variance) == (0.1, 0)


def test_all_null_column_has_no_statistics(spark):
    assert quantiles.summarize(spark.range(3), ["NULL"], [0.5]) == [
        quantiles.Summary(quantiles=(None,))
    ]


def test_approximate_quartiles_are_within_rank_error(spark, any_dir):
    panel = load(any_dir, "lab_panel")
    for name, row in to_indexed_pandas(
        approx_quartile_bounds(spark, any_dir)
    ).iterrows():
        values = panel[name].dropna()
        tolerance = 0.001 * row.n + 1
        assert row.n == len(values) and pd.isna(row.q2) == values.empty
        for estimate, probability in ((row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)):
            assert (
                (values < estimate).sum() - tolerance
                <= probability * row.n
                <= (values <= estimate).sum() + tolerance
            )


@pytest.fixture
def many_slices(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.range(900).selectExpr(
        "IF(id % 3 = 0, NULL, id % 7) AS team", "id", "double(id * id % 41) AS value"
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_large_group_spans_partitions_with_correct_running_totals(many_slices):
    groups = SortedGroups.of(many_slices, ["team"], ["id DESC"])
    assert groups.sliced.where("team IS NULL").select("_slice").distinct().count() > 1
    result = to_indexed_pandas(
        groups.running(seen="value").following("next_id", "id").rows, "id"
    )[::-1]
    by_team = result.assign(own_id=result.index).groupby("team", dropna=False)
    assert result.seen.equals(by_team.value.cumsum()) and result.seen_total.equals(
        by_team.value.transform("sum")
    )
    assert result.next_id.equals(by_team.own_id.shift(-1))


def test_grouped_medians_are_exact(many_slices):
    result = to_indexed_pandas(grouped_median(many_slices, ["team"], "value"))
    assert (
        result["median"].tolist()
        == many_slices.toPandas().groupby("team", dropna=False).value.median().tolist()
    )
