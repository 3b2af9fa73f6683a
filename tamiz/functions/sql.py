"""Render identifiers and literals as Spark SQL, safely handling special characters."""

import math
import re
from collections.abc import Iterable
from datetime import date
from numbers import Integral

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_TEXT = re.compile(r"[\w .,:<=>+#/-]*")


def name(column: str) -> str:
    """Quote a column name with backticks."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: str | float | bool | date | None) -> str:
    """Render a literal. Doubles keep full precision; text with special characters is hex-encoded to avoid escaping."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, Integral):
        return f"({value})"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def utc_midnight(day: date) -> str:
    """Return the timestamp of midnight UTC on `day`, regardless of the session time zone."""
    return f"timestamp({literal(f'{day} 00:00:00Z')})"


def listed(values: Iterable) -> str:
    """Render values as comma-separated literals for `IN (...)` and `array(...)`."""
    return ", ".join(map(literal, values))


def array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def lookup(expression: str, mapping: dict) -> str:
    """Look up the expression's value in `mapping`, returning null for missing keys."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expression} {cases} END" if mapping else "NULL"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for a row. Null conditions count as false."""
    return (
        "("
        + (" + ".join(f"IF({condition}, 1, 0)" for condition in conditions) or "0")
        + ")"
    )


def columns(**expressions: str) -> list[Column]:
    """Convert named expressions to aliased columns for `agg` and `select`."""
    return [
        F.expr(f"{expression} AS {name(alias)}")
        for alias, expression in expressions.items()
    ]
