"""Tests for splits, folds and samples, which must be exactly sized, unbiased and independent of row order."""

import math

import pandas as pd
import pytest

from tamiz.operators import splitting
from tests.support import load


def _count_split_sizes(
    df, assignment: splitting.SplitAssignment, stratum: str
) -> dict[int, list[int]]:
    assigned = df.selectExpr(
        f"int({stratum}) AS stratum", f"{assignment.part} AS part"
    ).toPandas()
    return {
        group: row.tolist()
        for group, row in pd.crosstab(assigned.stratum, assigned.part).iterrows()
    }


@pytest.mark.parametrize(
    ("n_rows", "stratum", "expected"),
    [
        (11, "0", {0: [3, 8]}),
        (15, "0", {0: [3, 12]}),
        (100, "id < 20", {0: [16, 64], 1: [4, 16]}),
    ],
)
def test_split_rounds_test_size_up(spark, n_rows, stratum, expected):
    df = spark.range(n_rows)
    assert (
        _count_split_sizes(
            df, splitting.train_test_split(df, "id", 0.2, 42, stratum), stratum
        )
        == expected
    )


def test_split_sizes_are_exact_when_boundaries_require_multiple_scans(
    spark, monkeypatch
):
    monkeypatch.setattr(splitting, "LISTED_HASHES", 1)
    df = spark.range(50_003)
    assignment = splitting.train_test_split(df, "id", 0.2, 1, "id % 3 = 0", folds=4)
    assert _count_split_sizes(df, assignment, "id % 3 = 0") == assignment.sizes
    assert [assignment.size(part) for part in range(5)] == [
        10_001,
        10_001,
        10_001,
        10_000,
        10_000,
    ]


def test_proportional_allocation_breaks_ties_by_lowest_class():
    assert splitting.allocate_proportionally({0: 7, 1: 7}, 3) == {0: 2, 1: 1}
