"""Statistics that are fitted on one table and applied, as plain projections, to any table or stream."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tamiz.functions import numeric, sql
from tamiz.operators import columns, profiling
from tamiz.operators.quantiles import Summary, summarize_columns
from tamiz.runtime import run_concurrently
from tamiz.sources.files import JsonSerializable

# An outlier must exceed its bounds by more than this, so that rounding errors aren't flagged.
OUTLIER_TOLERANCE = 1e-7


@dataclass(frozen=True)
class ClipBounds(JsonSerializable):
    """Clipping bounds [Q1 - factor * IQR, Q3 + factor * IQR] for each non-empty column.

    Equal quartiles collapse a column to that value, so a rare 0/1 flag that is stored as a double
    becomes all 0. Exclude such a column from `names` to preserve it.
    """

    bounds: dict[str, list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, factor: float, names: Sequence[str] | None = None
    ) -> "ClipBounds":
        names = columns.floating_point_columns(df) if names is None else names
        return cls.of(summarize_columns(df, names, (0.25, 0.75)), factor)

    @classmethod
    def of(cls, summaries: dict[str, Summary], factor: float) -> "ClipBounds":
        """Build bounds from summaries whose first and last quantiles are Q1 and Q3."""
        bounds = {}
        for name, summary in summaries.items():
            if summary.n:
                q1, *_, q3 = summary.quantiles
                bounds[name] = [q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)]
        return cls(bounds)

    def apply(self, df: DataFrame) -> DataFrame:
        clipped = {
            name: numeric.clip(sql.name(name), *map(sql.literal, limits))
            for name, limits in self.bounds.items()
        }
        return columns.assign(df, clipped)

    def any_outlier(self) -> str:
        """Return a SQL predicate that matches rows with at least one out-of-bounds value."""
        excesses = (
            f"greatest({sql.literal(lower)} - {sql.name(name)}, {sql.name(name)} - {sql.literal(upper)})"
            for name, (lower, upper) in self.bounds.items()
        )
        return f"({sql.count_true(f'{excess} > {OUTLIER_TOLERANCE}' for excess in excesses)} > 0)"


@dataclass(frozen=True)
class FillValues(JsonSerializable):
    """Imputation values: the exact median of each double column and the mode of each string column."""

    values: dict[str, float | str]

    @classmethod
    def fit(cls, df: DataFrame) -> "FillValues":
        numeric_summaries, text_summaries = run_concurrently(
            df.sparkSession,
            lambda: summarize_columns(df, columns.floating_point_columns(df), (0.5,)),
            lambda: profiling.summarize_text(df, columns.string_columns(df)),
        )
        medians = {
            name: summary.quantiles[0]
            for name, summary in numeric_summaries.items()
            if summary.n
        }
        return cls(
            medians
            | {
                name: summary.top_value
                for name, summary in text_summaries.items()
                if summary.n
            }
        )

    def apply(self, df: DataFrame) -> DataFrame:
        filled = {
            name: f"coalesce({sql.name(name)}, {sql.literal(value)})"
            for name, value in self.values.items()
        }
        return columns.assign(df, filled)


@dataclass(frozen=True)
class Scaling(JsonSerializable):
    """The mean and population standard deviation used to standardize each non-empty column."""

    moments: dict[str, list[float]]

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> "Scaling":
        return cls.of(summarize_columns(df, names))

    @classmethod
    def of(cls, summaries: dict[str, Summary]) -> "Scaling":
        return cls(
            {
                name: [summary.mean, math.sqrt(summary.variance)]
                for name, summary in summaries.items()
                if summary.n
            }
        )

    def apply(self, df: DataFrame) -> DataFrame:
        scaled = {
            name: numeric.standardize(sql.name(name), *moments)
            for name, moments in self.moments.items()
        }
        return columns.assign(df, scaled)
