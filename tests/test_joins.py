"""Tests that tables that scale with the input use shuffle joins, regardless of Spark's size estimate."""

import numpy as np

from tamiz.operators.joins import skew_aware_join
from tamiz.runtime import stage


def _uses_broadcast(df) -> bool:
    return "BroadcastExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_skew_aware_join_broadcasts_only_with_hint(spark):
    df = spark.range(100).selectExpr("id", "id % 5 AS key")
    lookup_df = spark.range(5).toDF("key")
    assert not _uses_broadcast(skew_aware_join(df, lookup_df, "key", "id"))
    assert _uses_broadcast(
        skew_aware_join(df, lookup_df.hint("broadcast"), "key", "id")
    )
