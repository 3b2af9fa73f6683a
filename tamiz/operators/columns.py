"""Schema-based column selection and transformation."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tamiz.functions import sql


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def floating_point_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, DoubleType, FloatType)


def string_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, StringType)


def measurement_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns, excluding identifiers (`id` or `*_id`)."""
    return [
        name
        for name in columns_of_type(df, NumericType)
        if name.lower().rpartition("_")[2] != "id"
    ]


def find(df: DataFrame, *candidates: str) -> str | None:
    """Return the actual column name for the first candidate that matches case-insensitively, or None."""
    names_by_lowercase = {name.lower(): name for name in reversed(df.columns)}
    return next(
        (
            names_by_lowercase[name.lower()]
            for name in candidates
            if name.lower() in names_by_lowercase
        ),
        None,
    )


def require_column(df: DataFrame, column: str) -> str:
    resolved_name = find(df, column)
    if resolved_name is None:
        raise ValueError(
            f"Column {column} is missing; the table has {', '.join(df.columns)}."
        )
    return resolved_name


def assign(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Replace existing columns, preserving their order, and append new ones in a single projection."""
    projection = {name: sql.name(name) for name in df.columns}
    projection |= {
        name: f"{expression} AS {sql.name(name)}"
        for name, expression in expressions.items()
    }
    return df.selectExpr(*projection.values()) if expressions else df


def transform_columns(
    df: DataFrame, names: Iterable[str], func: Callable[[str], str]
) -> DataFrame:
    """Apply a SQL function to each of the named columns."""
    return assign(df, {name: func(sql.name(name)) for name in names})


def digest(df: DataFrame) -> list[str]:
    """Return SQL expressions for both halves of a 128-bit row hash, used in place of the row in shuffles and state."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in map(sql.name, df.columns)
    )
    return [f"xxhash64({salt}, {hash_args})" for salt in (1, 2)]


def aggregate(df: DataFrame, expressions: Sequence[str]) -> list:
    """Evaluate global aggregate expressions in a single scan and return their values."""
    if not expressions:
        return []
    return list(
        df.selectExpr(
            *(
                f"{expression} AS _{index}"
                for index, expression in enumerate(expressions)
            )
        ).collect()[0]
    )
