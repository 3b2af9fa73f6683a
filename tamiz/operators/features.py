"""Derived clinical features and categorical encodings."""

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions import clinical, sql, text
from tamiz.operators import columns, profiling
from tamiz.operators.ordering import SortedGroups

# Columns with more distinct values than this are not expanded into indicators.
LOW_CARDINALITY_THRESHOLD = 20


def find_measurement_sql(df: DataFrame, *names: str) -> str | None:
    """Return SQL for the first of the named columns that exists, parsing it as a number if it is a string."""
    column = columns.find(df, *names)
    if column is None:
        return None
    return (
        text.number(text.strip_whitespace(sql.name(column)))
        if column in columns.string_columns(df)
        else sql.name(column)
    )


def add_clinical_features(df: DataFrame) -> DataFrame:
    """Add `bmi` and `age_bin`, each only if its source columns are present."""
    weight = find_measurement_sql(df, "weight")
    height = find_measurement_sql(df, "height")
    age = find_measurement_sql(df, "age", "edad")
    derived = {}
    if weight and height:
        derived["bmi"] = clinical.body_mass_index(weight, height)
    if age:
        derived["age_bin"] = clinical.age_group(age)
    return columns.assign(df, derived)


def expand_indicators(df: DataFrame, categories: dict[str, list[str]]) -> DataFrame:
    """Dummy-encode each column as 0/1 indicators, dropping the first category. Nulls encode as all zeros.

    Indicators are named `column_value`. Spark column names are case-insensitive (`sexo_F` collides with
    `sexo_f`), so colliding names get a numeric suffix. The `indicator` metadata always holds the original name.
    """
    passthrough_columns = [name for name in df.columns if name not in categories]
    used_names = {name.casefold() for name in passthrough_columns}
    indicators, codes = [], {}
    for column, values in categories.items():
        codes[column] = (
            f"nvl(array_position(array({sql.listed(values or [''])}), {sql.name(column)}), 0)"
        )
        for code, value in enumerate(values[1:], start=2):
            indicator = f"{column}_{value}"
            candidate_names = chain(
                [indicator], (f"{indicator}__{suffix}" for suffix in count(2))
            )
            output_name = next(
                name for name in candidate_names if name.casefold() not in used_names
            )
            used_names.add(output_name.casefold())
            flag = F.expr(f"tinyint({sql.name(column)} = {code})")
            indicators.append(
                flag.alias(output_name, metadata={"indicator": indicator})
            )
    return columns.assign(df, codes).select(
        *map(sql.name, passthrough_columns), *indicators
    )


def map_to_indicator_names(
    df: DataFrame, categories: dict[str, list[str]]
) -> DataFrame:
    """Replace each value with the name of its active indicator, if any: the narrow form of `expand_indicators`."""
    name_exprs = {}
    for column, values in categories.items():
        non_baseline_value = (
            f"nullif({sql.name(column)}, {sql.literal(values[0] if values else None)})"
        )
        name_exprs[column] = (
            f"concat({sql.literal(f'{column}_')}, {non_baseline_value})"
        )
    return columns.assign(df, name_exprs)


def fit_categories(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each column's distinct values, nulls last, with their `position` in the combined one-hot vector."""
    values = profiling.count_text_values(df, names).selectExpr(
        "series", "value IS NULL AS is_null", "value"
    )
    ranked = SortedGroups.of(values, [], values.columns).running(place="1").rows
    return ranked.selectExpr(
        f"{profiling.series_name(names)} AS column_name",
        "value",
        "int(place - 1) AS position",
    )


def one_hot(df: DataFrame, categories: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the one-hot vector `encoded` and `n_unknown`, the number of columns with an unseen category.

    The categories are joined rather than collected, so Spark broadcasts them only if the table is small.
    """
    position_columns = [f"_position_{index}" for index in range(len(names))]
    for name, position_column in zip(names, position_columns):
        lookup = categories.where(f"column_name = {sql.literal(name)}")
        lookup = lookup.selectExpr("value AS _value", f"position AS {position_column}")
        df = df.join(lookup, F.expr(f"{sql.name(name)} <=> _value"), "left").drop(
            "_value"
        )
    encoded = f"transform(array_repeat(0, {categories.count()}), (zero, at) -> IF(at IN ({', '.join(position_columns)}), 1, 0))"
    n_unknown = sql.count_true(
        f"{position_column} IS NULL" for position_column in position_columns
    )
    return columns.assign(df, {"encoded": encoded, "n_unknown": n_unknown}).drop(
        *position_columns
    )
