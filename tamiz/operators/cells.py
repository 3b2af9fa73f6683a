"""Grouped and cogrouped operations on cells: numbered groups of rows, each small enough for one task."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tamiz.functions import sql
from tamiz.operators import columns
from tamiz.runtime import broadcast_if_small, materialize, ship_package, tune_worker

# A cell with more queries than this is salted: its members are replicated and its queries split across the replicas.
VISITORS_PER_TASK = 200_000

# With more cells than this, each task processes several cells sequentially.
MAX_TASKS = 100_000

# A prime larger than the task count, so that replicas of a cell are assigned to different tasks.
_COPY_STRIDE = 1_000_003


def apply_to_cells(
    rows: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
    n_cells: int,
) -> DataFrame:
    """Apply `func` to the rows of each `cell`, and conform its output to `schema`."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def process_cell(table: pa.Table) -> pa.Table:
        tune_worker()
        return _conform_to_schema(func(table), arrow_schema)

    return _group_round_robin(rows, n_cells).applyInArrow(process_cell, schema)


def cogroup_cells(
    members_df: DataFrame,
    queries_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    n_cells: int,
    max_queries_per_cell: int,
    party: str = "1",
) -> DataFrame:
    """Cogroup by `cell` and apply `func(members, queries)`, splitting a skewed cell's queries across several calls.

    Both DataFrames need a `cell` column, and `queries_df` also needs `id`. The caller must bound the number of
    members per cell, which may be zero. Queries may be skewed towards any cell, up to `max_queries_per_cell`.
    `party` is a SQL expression for a row's weight: the number of queries it represents.
    """
    ship_package(members_df.sparkSession)
    n_extra_replicas = 0
    if max_queries_per_cell > VISITORS_PER_TASK:
        members_df, queries_df, n_extra_replicas = _salt_skewed_cells(
            members_df, materialize(queries_df), party
        )
    arrow_schema = to_arrow_schema(schema)

    def process_cell(members: pa.Table, queries: pa.Table) -> pa.Table:
        tune_worker()
        return (
            _conform_to_schema(func(members, queries), arrow_schema)
            if len(queries)
            else arrow_schema.empty_table()
        )

    salt_expr = "_copy" if n_extra_replicas else "0"
    grouped_members, grouped_queries = (
        _group_round_robin(df, n_cells + n_extra_replicas, salt_expr)
        for df in (members_df, queries_df)
    )
    return grouped_members.cogroup(grouped_queries).applyInArrow(process_cell, schema)


def _salt_skewed_cells(
    members_df: DataFrame, queries_df: DataFrame, party: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return both DataFrames, with a `_copy` salt column if any cell is skewed, and the number of replicas added."""
    skewed_df = queries_df.groupBy("cell").agg(
        *sql.columns(_extra=f"sum({party}) DIV {VISITORS_PER_TASK}")
    )
    skewed_df = materialize(skewed_df.where("_extra > 0"))
    (n_extra_replicas,) = columns.aggregate(skewed_df, ["coalesce(sum(_extra), 0)"])
    if n_extra_replicas:
        skewed_df = broadcast_if_small(skewed_df, n_extra_replicas)
        max_salt_expr = "nvl(_extra, 0)"
        members_df = members_df.join(skewed_df, "cell", "left").selectExpr(
            "*", f"explode(sequence(0, {max_salt_expr})) AS _copy"
        )
        queries_df = queries_df.join(skewed_df, "cell", "left").selectExpr(
            "*", f"pmod(hash(id, cell), {max_salt_expr} + 1) AS _copy"
        )
    return members_df, queries_df, n_extra_replicas


def _group_round_robin(rows: DataFrame, n_groups: int, copy: str = "0") -> GroupedData:
    """Assign cells to tasks round-robin. Cost depends on comparisons, not bytes, so hashing or coalescing causes skew."""
    n_tasks = max(1, min(n_groups, MAX_TASKS))
    assigned_df = columns.assign(
        rows,
        {"_copy": copy, "_task": f"int((cell + {copy} * {_COPY_STRIDE}) % {n_tasks})"},
    )
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    return (
        assigned_df.toDF(*assigned_df.columns)
        .repartitionById(n_tasks, "_task")
        .groupBy("_task", "cell", "_copy")
    )


def _conform_to_schema(table: pa.Table, schema: pa.Schema) -> pa.Table:
    return table.select(schema.names).cast(schema)
