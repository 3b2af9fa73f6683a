"""Arithmetic SQL expressions with explicit handling of nulls, NaN and division by zero."""

from collections.abc import Iterable

from tamiz.functions import sql


def is_finite(value: str) -> str:
    """Check that the value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return f"(abs({value}) < double('inf'))"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN {is_finite(value)} THEN {value} END"


def clip(value: str, lower: str, upper: str) -> str:
    """Clip the value to the given bounds. Unlike `greatest` and `least`, this preserves nulls."""
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def standardize(value: str, mean: float, stddev: float) -> str:
    """Return the z-score of the value, treating a zero standard deviation as 1."""
    return f"(({value} - {sql.literal(mean)}) / {sql.literal(stddev or 1.0)})"


def share(numerator: str, denominator: str) -> str:
    """Return `numerator / denominator`, or 0 if the denominator is zero."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def percent(numerator: str, denominator: str) -> str:
    """Return a percentage rounded half-even to two decimals, or null if the denominator is zero."""
    return f"bround(try_divide(100D * {numerator}, {denominator}), 2)"


def dot(vector: str, weights: Iterable[float]) -> str:
    """Return the dot product of an array column and constant weights, unrolled to support Spark codegen."""
    return total(
        [
            f"{vector}[{index}] * {sql.literal(weight)}"
            for index, weight in enumerate(weights)
        ]
    )


def squared_distance(left: str, right: str, n_dims: int) -> str:
    """Return the squared Euclidean distance between two array columns of length `n_dims`, unrolled like `dot`."""
    diffs = [f"({left}[{index}] - {right}[{index}])" for index in range(n_dims)]
    return total([f"{diff} * {diff}" for diff in diffs])


def total(terms: list[str]) -> str:
    """Sum the terms as a balanced tree, since a flat chain of thousands overflows the analyzer's stack."""
    if len(terms) <= 16:
        return "(" + (" + ".join(terms) or "0D") + ")"
    mid = len(terms) // 2
    return f"({total(terms[:mid])} + {total(terms[mid:])})"
