"""Ranks and running totals within groups of any size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions import sql
from tamiz.runtime import materialize, materialize_lookup


@dataclass(frozen=True)
class SortedGroups:
    """Window functions that avoid shuffling an entire group to one task.

    Rows are range-partitioned into evenly sized slices, regardless of group boundaries. Each function
    runs within a slice, and its result is corrected using one summary row per group and slice.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: str

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "SortedGroups":
        """Range-partition `df` by `keys` and `order`.

        The `order` columns, each optionally followed by " DESC", must uniquely identify a row within its group.
        """
        sort_columns = [
            F.desc(term.removesuffix(" DESC")) if term.endswith(" DESC") else term
            for term in order
        ]
        partitioned = df.repartitionByRange(*keys, *sort_columns).withColumn(
            "_slice", F.spark_partition_id()
        )
        # Range boundaries come from a random sample, so materialize the partitions before reading them twice.
        return cls(materialize(partitioned), tuple(keys), ", ".join(order))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def where(self, condition: str) -> "SortedGroups":
        return replace(self, sliced=materialize(self.sliced.where(condition)))

    def running(self, **expressions: str) -> "SortedGroups":
        """For each named expression, add its inclusive running sum as `name` and its group total as `name_total`."""
        preceding_window = (
            f"{self._over_slices()} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        group_window = f"{self._over_slices()} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        running_window = f"{self._within_slice()} ROWS UNBOUNDED PRECEDING"
        sums, corrections, results = {}, {}, {}
        for name, expression in expressions.items():
            sums[name] = f"sum({expression})"
            corrections[f"_before_{name}"] = (
                f"coalesce(sum({name}) OVER ({preceding_window}), 0)"
            )
            corrections[f"{name}_total"] = f"sum({name}) OVER ({group_window})"
            results[name] = (
                f"_before_{name} + sum({expression}) OVER ({running_window})"
            )
        per_slice = self.sliced.groupBy(*self.keys, "_slice").agg(*sql.columns(**sums))
        return self._corrected(per_slice, corrections, results)

    def following(self, name: str, value: str) -> "SortedGroups":
        """Add `lead(value)` as column `name`, which is null in each group's last row. `value` must not be null."""
        numbered = self.sliced.selectExpr(
            "*", f"row_number() OVER ({self._within_slice()}) AS _number"
        )
        corrections = {"_next_head": f"lead({value}) OVER ({self._over_slices()})"}
        results = {
            name: f"coalesce(lead({value}) OVER ({self._within_slice()}), _next_head)"
        }
        return self._corrected(numbered.where("_number = 1"), corrections, results)

    def _over_slices(self) -> str:
        return f"PARTITION BY {', '.join(self.keys) or '_slice < 0'} ORDER BY _slice"

    def _within_slice(self) -> str:
        return f"PARTITION BY {', '.join([*self.keys, '_slice'])} ORDER BY {self.order}"

    def _corrected(
        self, per_slice: DataFrame, corrections: dict[str, str], results: dict[str, str]
    ) -> "SortedGroups":
        join_keys = {f"_of_{key}": key for key in (*self.keys, "_slice")}
        join_condition = F.expr(
            " AND ".join(f"{key} <=> {alias}" for alias, key in join_keys.items())
        )
        joined = self.sliced.join(
            materialize_lookup(
                per_slice.select(*sql.columns(**join_keys, **corrections))
            ),
            join_condition,
        )
        temp_columns = [
            name for name in (*join_keys, *corrections) if name.startswith("_")
        ]
        return replace(
            self, sliced=joined.select("*", *sql.columns(**results)).drop(*temp_columns)
        )


def grouped_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact `median` of a column for each group that has non-null values."""
    counts = df.selectExpr(*keys, f"{sql.name(column)} AS value").dropna(subset="value")
    counts = counts.groupBy(*keys, "value").agg(*sql.columns(n="count(*)"))
    ranked = SortedGroups.of(counts, keys, ["value"]).running(seen="n").rows
    lower = "min(IF(2 * seen >= seen_total, value, NULL))"
    upper = "min(IF(2 * seen > seen_total, value, NULL))"
    return ranked.groupBy(*keys).agg(*sql.columns(median=f"({lower} + {upper}) / 2"))
