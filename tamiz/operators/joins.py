"""Joins that handle data skew by salting hot keys."""

from pyspark.sql import DataFrame

from tamiz.functions import sql
from tamiz.runtime import materialize_lookup

# Join keys with more rows than this are salted across multiple tasks.
ROWS_PER_KEY = 100_000


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    n_tasks: int | None = None,
) -> DataFrame:
    """Join `rows` to a `table` that is unique on `key`. `rows` is scanned twice, first to detect hot keys.

    For hot keys, `rows` is salted with a hash of `spread_by` and the `table` row is replicated once per salt.
    `table` is broadcast only if it has a broadcast hint: Spark sizes a vector as a single value in a compressed
    file, so it would mistake millions of points for a small table. Set `n_tasks` when `rows` is much larger than
    the input that the session's shuffle partitions were sized for.
    """

    def join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        if n_tasks:
            left = left.repartition(n_tasks, *keys)
            right = right.repartition(n_tasks, *keys)
        return left.hint("merge").join(right, list(keys), how)

    hot_keys = (
        rows.groupBy(key)
        .agg(*sql.columns(_salts=f"ceil(count(*) / {ROWS_PER_KEY})"))
        .where("_salts > 1")
    )
    hot_keys = materialize_lookup(hot_keys)
    if hot_keys.isEmpty():
        return join(rows, table, key)
    salted = rows.join(hot_keys, key, "left").selectExpr(
        "*", f"pmod(xxhash64({spread_by}), nvl(_salts, 1)) AS _salt"
    )
    replicated = table.join(hot_keys, key, "left").selectExpr(
        "*", "explode(sequence(0, nvl(_salts, 1) - 1)) AS _salt"
    )
    return join(salted.drop("_salts"), replicated.drop("_salts"), key, "_salt").drop(
        "_salt"
    )
