"""Join helpers that handle key skew and preserve the caller's columns."""

from pyspark.sql import DataFrame

from tamiz.functions import sql
from tamiz.runtime import materialize_lookup

# A key with more than `HOT_ROWS` rows is hot. The threshold is raised for large tables, so that at most
# `MAX_HOT_KEYS` keys are hot.
HOT_ROWS = 1_000
MAX_HOT_KEYS = 100_000


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    weight_col: str,
    spread_by: str,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Inner join `rows` with `table`, salting hot keys to avoid skew.

    `table` must have one row per `key`, with the approximate number of matching `rows` in `weight_col`. Each hot
    key's row is replicated once per salt, and the matching rows are salted by a hash of `spread_by`. Only the list
    of hot keys is broadcast, and it has at most `MAX_HOT_KEYS` entries. If `table` is expensive to recompute, pass
    `weights`, a materialized table with the same keys and weights, to read the hot keys from instead.
    """
    weights = table if weights is None else weights
    total_weight = weights.selectExpr(f"nvl(sum({weight_col}), 0)").first()[0]
    n_salts_expr = (
        f"ceil({weight_col} / {max(HOT_ROWS, total_weight // MAX_HOT_KEYS + 1)})"
    )
    hot_keys = (
        weights.selectExpr(key, f"{n_salts_expr} AS _salts")
        .where("_salts > 1")
        .hint("broadcast")
    )
    salted_rows = rows.join(hot_keys, key, "left").selectExpr(
        "*", f"pmod(xxhash64({spread_by}), nvl(_salts, 1)) AS _salt"
    )
    replicated_table = table.selectExpr(
        "*", f"explode(sequence(0, {n_salts_expr} - 1)) AS _salt"
    )
    return salted_rows.join(replicated_table.hint("merge"), [key, "_salt"]).drop(
        "_salt", "_salts"
    )


def stash_columns(docs: DataFrame, *expressions: str) -> DataFrame:
    """Rename all columns by position to avoid collisions with intermediate columns, and append `expressions`."""
    return docs.selectExpr(
        *(f"{sql.name(name)} AS {stashed_name(docs, name)}" for name in docs.columns),
        *expressions,
    )


def stashed_name(docs: DataFrame, name: str) -> str:
    """Return the positional alias that `stash_columns` gives a column."""
    return f"_{[column.lower() for column in docs.columns].index(name.lower())}"


def restore_columns(
    stashed_df: DataFrame, docs: DataFrame, **result_exprs: str
) -> DataFrame:
    """Restore the stashed columns of `docs` and append `result_exprs`, replacing any columns with the same name."""
    original_cols = {
        name.lower() if name.lower() in result_exprs else name: stashed_name(docs, name)
        for name in docs.columns
    }
    return stashed_df.select(*sql.columns(**(original_cols | result_exprs)))


def anti_join(docs: DataFrame, key: str, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose `key`, a named expression, is not in the single-column table `excluded_keys`."""
    return restore_columns(
        stash_columns(docs, key).join(
            materialize_lookup(excluded_keys.distinct()), excluded_keys.columns, "anti"
        ),
        docs,
    )
