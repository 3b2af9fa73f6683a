"""Validate and clean raw tables."""

import logging
import re
from collections import Counter
from collections.abc import Iterable
from itertools import compress

from pyspark.sql import Column, DataFrame

from tamiz.functions import numeric, sql, text
from tamiz.operators import columns
from tamiz.runtime import stage

log = logging.getLogger(__name__)


def require_non_empty(df: DataFrame, table_name: str) -> int:
    """Log a table's shape and return its row count. Raise ValueError if it is empty."""
    n_rows = df.count()
    if n_rows == 0:
        raise ValueError(f"Table {table_name} has no rows.")
    log.info("%s has %d rows and %d columns", table_name, n_rows, len(df.columns))
    return n_rows


def safe_name(header: str) -> str:
    """Sanitize a schema field name using the same rules as `text.sanitize_column_name`."""
    words = re.findall(f"[^{text.WHITE_SPACE}]+", header)
    return re.sub(r"\W", "", "_".join(words), flags=re.ASCII)


def normalize_names(df: DataFrame) -> DataFrame:
    """Sanitize all column names. Raise ValueError if any become empty or collide, ignoring case."""
    names = [safe_name(header) for header in df.columns]
    name_counts = Counter(name.lower() for name in names)
    invalid_headers = [
        header
        for header, name in zip(df.columns, names)
        if not name or name_counts[name.lower()] > 1
    ]
    if invalid_headers:
        raise ValueError(
            f"Column names clash or vanish once normalised: {invalid_headers}"
        )
    return df.toDF(*names)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, the only missing value that Spark's aggregates skip."""
    return columns.transform_columns(
        df, columns.floating_point_columns(df), numeric.finite
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows after replacing non-finite values with null. Nulls compare as equal."""
    return nullify_non_finite(df).distinct()


def count_row_copies(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Return `cols` for each distinct row, with its occurrence count as `copies`. Other columns aren't shuffled."""
    hash_high, hash_low = columns.digest(df)
    hashed_df = df.select(*sql.columns(_high=hash_high, _low=hash_low), *cols)
    return (
        hashed_df.groupBy(*map(sql.name, hashed_df.columns))
        .agg(*sql.columns(copies="count(*)"))
        .drop("_high", "_low")
    )


def trim_text(df: DataFrame) -> DataFrame:
    """Trim whitespace from string columns and replace blank values with null."""
    return columns.transform_columns(df, columns.string_columns(df), text.trimmed)


def clean_rows(df: DataFrame) -> DataFrame:
    """Deduplicate, then trim. Rows that differ only in whitespace are separate entries, so both are kept."""
    return trim_text(drop_duplicate_rows(df))


def ensure_key_column(df: DataFrame, key_col: str) -> DataFrame:
    """Add a surrogate key if `key_col` is missing, staging the result so that the generated ids are stable."""
    if columns.find(df, key_col):
        return df
    return stage(
        df.selectExpr(f"monotonically_increasing_id() AS {sql.name(key_col)}", "*")
    )


def numeric_text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the string columns whose values are all numeric, skipping all-null columns. Expects trimmed input."""
    names = [name for name in columns.string_columns(df) if name not in exclude]
    is_numeric_exprs = [
        f"every({text.matches(sql.name(name), text.NUMBER_PATTERN)})" for name in names
    ]
    return [
        name
        for name, is_numeric in zip(names, columns.aggregate(df, is_numeric_exprs))
        if is_numeric
    ]


def parse_numbers(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Parse trimmed string columns as doubles. Non-numeric values become null."""
    return columns.transform_columns(df, names, text.number)


def widen_integers(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Cast integer measurement columns to double. Identifiers and binary codes such as 0/1 or 1/2 are unchanged."""
    names = [
        name
        for name in columns.measurement_columns(df.drop(*exclude))
        if name not in columns.floating_point_columns(df)
    ]
    should_widen = columns.aggregate(
        df, [f"max({sql.name(name)}) > min({sql.name(name)}) + 1D" for name in names]
    )
    return columns.transform_columns(
        df, compress(names, should_widen), "double({})".format
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values. Missing-value markers become null.

    Integer measurements are cast to double like other measurements; only identifiers become integers.
    """
    names = columns.string_columns(df)
    cleaned_exprs = {
        name: text.unless_missing(text.strip_whitespace(sql.name(name)))
        for name in names
    }
    inference_exprs = [
        text.infer_type(sql.name(name), text.EXTENDED_NUMBER_PATTERN) for name in names
    ]
    inferred_types = columns.aggregate(
        columns.assign(df, cleaned_exprs), inference_exprs
    )
    cast_exprs = {}
    for (name, expression), data_type in zip(cleaned_exprs.items(), inferred_types):
        if data_type in ("empty", "string"):
            cast_exprs[name] = text.unless_missing(sql.name(name))
        else:
            cast_exprs[name] = f"CAST(replace({expression}, ',', '.') AS {data_type})"
    df = columns.assign(df, cast_exprs)
    return columns.transform_columns(
        df, set(names) & set(columns.measurement_columns(df)), "double({})".format
    )
