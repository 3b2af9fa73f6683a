"""Table profiling. Each function shares its scans across all columns."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tamiz.functions import numeric, sql
from tamiz.operators import columns
from tamiz.operators.ordering import SortedGroups
from tamiz.operators.quantiles import (
    QUARTILES,
    unpivot_finite_values,
    summarize_columns,
)
from tamiz.runtime import (
    run_concurrently,
    limit_partitions,
    map_concurrently,
    create_local_dataframe,
)

HISTOGRAM_BINS = 20

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1 percent.
_SKETCH_BITS = 14

# SQL templates that represent each type as an integer, so it can be grouped without a cast to string.
_AS_INTEGER = {"timestamp": "unix_micros({})", "date": "unix_date({})"} | dict.fromkeys(
    ("boolean", "tinyint", "smallint", "int", "bigint"), "{}"
)


@dataclass(frozen=True)
class TextSummary:
    """Statistics for the non-null values of a string column. Ties for `top_value` are broken by code point order."""

    n: int = 0
    n_unique: int = 0
    top_value: str | None = None
    top_count: int | None = None


@dataclass(frozen=True)
class TableProfile:
    """A table's row count, duplicate row count and per-column null counts."""

    n_rows: int
    n_duplicates: int
    nulls: dict[str, int]

    def totals(self) -> dict[str, int]:
        return {
            "n_rows": self.n_rows,
            "n_cols": len(self.nulls),
            "n_duplicates": self.n_duplicates,
            "n_nulls": sum(self.nulls.values()),
        }


def null_counts(frame: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and the null count of each column."""
    n_rows, *non_null_counts = columns.aggregate(
        frame, ["count(*)", *(f"count({sql.name(name)})" for name in frame.columns)]
    )
    return n_rows, {name: n_rows - n for name, n in zip(frame.columns, non_null_counts)}


def count_distinct_rows(frame: DataFrame) -> int:
    """Count distinct rows by digest, so that only 16 bytes per row are shuffled."""
    high, low = columns.digest(frame)
    return frame.select(*sql.columns(high=high, low=low)).distinct().count()


def profile_table(frame: DataFrame) -> TableProfile:
    (n_rows, nulls), n_distinct = map_concurrently(
        frame.sparkSession, lambda func: func(frame), (null_counts, count_distinct_rows)
    )
    return TableProfile(n_rows, n_rows - n_distinct, nulls)


def get_example_values(frame: DataFrame) -> dict[str, str | None]:
    """Return each column's minimum value as a string."""
    return dict(
        zip(
            frame.columns,
            columns.aggregate(
                frame, [f"string(min({sql.name(c)}))" for c in frame.columns]
            ),
        )
    )


def distinct_counts(frame: DataFrame) -> dict[str, int]:
    """Return the exact number of distinct non-null values in each column, using one shuffle."""
    stack_rows = []
    for index, (name, dtype) in enumerate(frame.dtypes):
        column = sql.name(name)
        int_sql = "NULL"
        double_sql = "NULL"
        string_sql = "NULL"
        if dtype in _AS_INTEGER:
            int_sql = _AS_INTEGER[dtype].format(column)
        elif dtype in ("double", "float"):
            double_sql = column
        else:
            string_sql = column
        stack_rows.append(
            f"{index}, bigint({int_sql}), double({double_sql}), string({string_sql})"
        )
    stacked = frame.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (series, whole, real, words)"
    )
    distinct = stacked.dropna(how="all", subset=["whole", "real", "words"]).distinct()
    counts = dict(distinct.groupBy("series").count().collect())
    return {name: counts.get(index, 0) for index, name in enumerate(frame.columns)}


def estimate_distinct(
    frame: DataFrame, names: Sequence[str]
) -> dict[str, tuple[int, int]]:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count."""
    aggregates = []
    for column in map(sql.name, names):
        sketch = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_SKETCH_BITS})"
        aggregates.append(f"struct(count({column}), hll_sketch_estimate({sketch}))")
    return dict(
        zip(names, map(tuple, columns.aggregate(limit_partitions(frame), aggregates)))
    )


def collect_low_cardinality_values(
    frame: DataFrame,
    names: Sequence[str],
    max_distinct: int,
    estimates: dict[str, tuple[int, int]] | None = None,
) -> dict[str, list]:
    """Collect the sorted distinct values of each column whose exact cardinality is at most `max_distinct`.

    A sketch first filters out high-cardinality columns, so their values are never shuffled.
    """
    estimates = estimates or estimate_distinct(frame, names)
    candidates = [name for name in names if estimates[name][1] <= 2 * max_distinct + 10]
    value_sets = columns.aggregate(
        frame, [f"collect_set({sql.name(name)})" for name in candidates]
    )
    distinct = {
        name: sorted(set(values)) for name, values in zip(candidates, value_sets)
    }
    return {
        name: values for name, values in distinct.items() if len(values) <= max_distinct
    }


def binary_columns(frame: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the columns in `names` that have exactly two distinct non-null values."""
    return [
        name
        for name, values in collect_low_cardinality_values(frame, names, 2).items()
        if len(values) == 2
    ]


def count_text_values(
    frame: DataFrame, names: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count `n` per `series` (the column's index in `names`) and string `value`, including nulls."""
    values = sql.array(f"string({sql.name(name)})" for name in names)
    unpivoted = frame.selectExpr(*group_by, f"posexplode({values}) AS (series, value)")
    return unpivoted.groupBy(*group_by, "series", "value").agg(
        *sql.columns(n="count(*)")
    )


def series_name(names: Sequence[str]) -> str:
    """Return SQL that maps the `series` index to its column name."""
    return f"string(array({sql.listed(names)})[series])"


def summarize_text(frame: DataFrame, names: Sequence[str]) -> dict[str, TextSummary]:
    summaries = dict.fromkeys(names, TextSummary())
    if names:
        aggregates = sql.columns(
            total="sum(n)", n_unique="count(*)", top="min(struct(-n AS rarity, value))"
        )
        for row in (
            count_text_values(frame, names)
            .dropna()
            .groupBy("series")
            .agg(*aggregates)
            .collect()
        ):
            summaries[names[row.series]] = TextSummary(
                row.total, row.n_unique, row.top.value, -row.top.rarity
            )
    return summaries


def value_counts(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each column's distinct values with their count, percentage and sort `position` (ascending, nulls last)."""
    numeric_indices = [
        index
        for index, name in enumerate(names)
        if name in columns.columns_of_type(frame, NumericType)
    ]
    numeric_value = f"IF(series IN ({sql.listed([-1, *numeric_indices])}), try_cast(value AS DOUBLE), NULL)"
    counts = count_text_values(frame, names).selectExpr(
        "*", "value IS NULL AS is_null", f"{numeric_value} AS number"
    )
    ranked = SortedGroups.of(
        counts, ["series"], ["is_null", "number", "value"]
    ).running(place="1", seen="n")
    return ranked.rows.selectExpr(
        f"{series_name(names)} AS column_name",
        "place - 1 AS position",
        "value",
        "n",
        f"{numeric.percent('n', 'seen_total')} AS percent",
    )


def histograms(
    frame: DataFrame, names: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram, including empty bins, for each column that has a finite value.

    The last bin includes the maximum. A constant column's range is extended by 0.5 on each side.
    """
    summaries = summarize_columns(frame, names).values()
    range_rows = [
        (index, summary.low, summary.high)
        for index, summary in enumerate(summaries)
        if summary.n
    ]
    ranges = create_local_dataframe(
        frame.sparkSession, range_rows, "series int, low double, high double"
    )
    bin_index = f"IF(low = high, {bins // 2}, least(floor({bins} * (value - low) / (high - low)), {bins - 1}))"
    values = unpivot_finite_values(frame, [sql.name(name) for name in names]).join(
        F.broadcast(ranges), "series"
    )
    binned = values.selectExpr(*ranges.columns, f"int({bin_index}) AS bin", "1L AS n")
    empty_bins = ranges.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin", "0L AS n"
    )
    counts = (
        binned.union(empty_bins)
        .groupBy(*ranges.columns, "bin")
        .agg(*sql.columns(n="sum(n)"))
    )
    start = "IF(low = high, low - 0.5D, low)"
    span = "IF(low = high, 1D, high - low)"
    return counts.selectExpr(
        f"{series_name(names)} AS column_name",
        "bin",
        f"{start} + {span} * bin / {bins} AS bin_low",
        f"{start} + {span} * (bin + 1) / {bins} AS bin_high",
        "n",
    )


def describe(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute moments and exact quartiles for numeric columns, and the mode for all other columns."""
    numeric_names = columns.columns_of_type(frame, NumericType)
    numeric_summaries, text_summaries = run_concurrently(
        frame.sparkSession,
        lambda: summarize_columns(
            frame, [name for name in names if name in numeric_names], QUARTILES
        ),
        lambda: summarize_text(
            frame, [name for name in names if name not in numeric_names]
        ),
    )
    rows = {}
    for name, summary in text_summaries.items():
        rows[name] = (
            name,
            summary.n,
            summary.n_unique,
            summary.top_value,
            summary.top_count,
            *[None] * 7,
        )
    for name, summary in numeric_summaries.items():
        stddev = (
            math.sqrt(summary.variance * summary.n / (summary.n - 1))
            if summary.n > 1
            else None
        )
        rows[name] = (
            name,
            summary.n,
            None,
            None,
            None,
            summary.mean,
            stddev,
            summary.low,
            *summary.quantiles,
            summary.high,
        )
    schema = """column_name string, n bigint, n_unique bigint, top_value string, top_count bigint, mean double,
                std double, min_value double, p25 double, p50 double, p75 double, max_value double"""
    return create_local_dataframe(
        frame.sparkSession, [rows[name] for name in names], schema
    )
