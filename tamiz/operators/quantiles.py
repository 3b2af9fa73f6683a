"""Exact quantiles for many columns at once, without sorting or collecting any of them.

Spark's `percentile` holds every distinct value of a column in one task. This module instead scans once
to compute the count, minimum and maximum of narrow buckets. For low-precision measurements, that is
enough to resolve a rank; otherwise the next scan splits only that rank's bucket into thousands more.
Input rows are never shuffled, and the number of buckets doesn't grow with the table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions import numeric, sql
from tamiz.runtime import create_local_dataframe

QUARTILES = (0.25, 0.5, 0.75)

# Approximate limits on the number of buckets in a scan, in total and per column.
BUCKETS_PER_SCAN = 1 << 20
_BUCKETS_PER_COLUMN = 1 << 16

# The first scan distinguishes values between these magnitudes, and is sized for this many powers of two.
_SMALLEST, _LARGEST = 2.0**-20, 2.0**48
_OCTAVES = 32

_RANGE_AGGREGATES = {"n": "count(*)", "low": "min(value)", "high": "max(value)"}
_MOMENT_AGGREGATES = {"mean": "avg(value)", "variance": "var_pop(value)"}


@dataclass(frozen=True)
class Summary:
    """Statistics for a column's finite values. `variance` is the population variance, exactly 0 for a constant column."""

    n: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    variance: float | None = None
    quantiles: tuple[float | None, ...] = ()

    def filled(self, value: float, n_rows: int) -> "Summary":
        """Return the range and moments of all `n_rows` rows after imputing `value`, which must lie within the range."""
        observed_ratio = self.n / n_rows
        delta = self.mean - value
        variance = (
            observed_ratio * self.variance
            + observed_ratio * (1 - observed_ratio) * delta * delta
        )
        return Summary(
            n_rows, self.low, self.high, value + observed_ratio * delta, variance
        )


@dataclass(frozen=True)
class _Place:
    """A target order statistic: the value at zero-based `rank` among the series' values in [low, high]."""

    series: int
    low: float
    high: float
    rank: int

    @classmethod
    def among(cls, buckets: pd.DataFrame, series: int, rank: int) -> "_Place":
        cumulative_counts = buckets["n"].to_numpy().cumsum()
        bucket_idx = cumulative_counts.searchsorted(rank, side="right")
        n, low, high = (
            buckets[name].iat[bucket_idx].item() for name in _RANGE_AGGREGATES
        )
        rank -= cumulative_counts[bucket_idx].item() - n
        return cls(
            series, high if rank == n - 1 else low, low if rank == 0 else high, rank
        )

    @property
    def span(self) -> tuple[int, float, float]:
        return self.series, self.low, self.high


def unpivot_finite_values(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """Unpivot finite values into (`series`, `value`) rows, where `series` is the zero-based expression index."""
    values = f"CAST({sql.array(expressions)} AS ARRAY<DOUBLE>)"
    return df.selectExpr(f"posexplode({values}) AS (series, value)").where(
        numeric.is_finite("value")
    )


def summarize_columns(
    df: DataFrame, names: Sequence[str], probabilities: Sequence[float] = ()
) -> dict[str, Summary]:
    return dict(
        zip(names, summarize(df, [sql.name(name) for name in names], probabilities))
    )


def summarize(
    df: DataFrame, expressions: Sequence[str], probabilities: Sequence[float] = ()
) -> list[Summary]:
    """Compute the count, range, moments and exact, linearly interpolated quantiles of each expression."""
    if not expressions:
        return []
    values = unpivot_finite_values(df, expressions)
    bucket = (
        _leading_bits(_buckets_per_part(len(expressions)) // _OCTAVES)
        if probabilities
        else "0"
    )
    buckets_by_series = _count_buckets(values, "series", bucket, **_MOMENT_AGGREGATES)
    summaries = [Summary(quantiles=(None,) * len(probabilities))] * len(expressions)
    targets = {}
    for series, buckets in buckets_by_series.items():
        summaries[series] = _merge_bucket_stats(buckets)
        positions = (summaries[series].n - 1) * np.array(probabilities)
        for rank in {*map(math.floor, positions), *map(math.ceil, positions)}:
            targets[series, rank] = _Place.among(buckets, series, rank)

    while unresolved := {
        key: target for key, target in targets.items() if target.low < target.high
    }:
        targets |= _refine_ranges(values, unresolved)

    def interpolate_quantile(series: int, probability: float) -> float:
        position = (summaries[series].n - 1) * probability
        lower = targets[series, math.floor(position)].low
        upper = targets[series, math.ceil(position)].low
        return lower + (upper - lower) * (position % 1)

    for series in buckets_by_series:
        summaries[series] = replace(
            summaries[series],
            quantiles=tuple(interpolate_quantile(series, p) for p in probabilities),
        )
    return summaries


def _buckets_per_part(n_parts: int) -> int:
    return max(_OCTAVES, min(_BUCKETS_PER_COLUMN, BUCKETS_PER_SCAN // n_parts))


def _leading_bits(steps_per_octave: int) -> str:
    """Return SQL that rounds `value` to its leading bits using Veltkamp splitting. The rounding is monotonic."""
    offset = sql.literal(_SMALLEST * 2.0**52)
    clamped = f"(least(greatest(value, {sql.literal(-_LARGEST)}), {sql.literal(_LARGEST)}) + {offset} - {offset})"
    scaled = (
        f"{clamped} * {sql.literal(2.0 ** (53 - steps_per_octave.bit_length()) + 1)}"
    )
    return f"{scaled} - ({scaled} - {clamped})"


def _count_buckets(
    values: DataFrame, part: str, bucket: str, **extra_aggregates: str
) -> dict[int, pd.DataFrame]:
    """Return statistics for the non-empty buckets in ascending order, grouped by the `part` column."""
    buckets = values.groupBy(part, *sql.columns(bucket=bucket)).agg(
        *sql.columns(**_RANGE_AGGREGATES, **extra_aggregates)
    )
    return dict(list(buckets.toArrow().sort_by("low").to_pandas().groupby(part)))


def _merge_bucket_stats(buckets: pd.DataFrame) -> Summary:
    n, low, high, means, variances = (
        buckets[name].to_numpy() for name in _RANGE_AGGREGATES | _MOMENT_AGGREGATES
    )
    means = np.where(low == high, low, means)
    mean = n / n.sum() @ means
    variance = n / n.sum() @ (variances + (means - mean) ** 2)
    return Summary(
        n.sum().item(), low[0].item(), high[-1].item(), mean.item(), variance.item()
    )


def _refine_ranges(
    values: DataFrame, targets: dict[tuple, _Place]
) -> dict[tuple, _Place]:
    """Narrow each target's range by splitting it into equal-width buckets, using a single scan."""
    span_ids = {
        span: span_id
        for span_id, span in enumerate({target.span for target in targets.values()})
    }
    rows = [(span_id, *span) for span, span_id in span_ids.items()]
    ranges = create_local_dataframe(
        values.sparkSession, rows, "span int, series int, low double, high double"
    )
    in_range = values.join(F.broadcast(ranges), "series").where(
        "value BETWEEN low AND high"
    )
    buckets_by_span = _count_buckets(
        in_range,
        "span",
        f"floor((value - low) / (high - low) * {_buckets_per_part(len(span_ids))})",
    )
    return {
        key: _Place.among(
            buckets_by_span[span_ids[target.span]], target.series, target.rank
        )
        for key, target in targets.items()
    }
