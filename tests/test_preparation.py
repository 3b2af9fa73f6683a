"""Tests for cleaning, feature engineering and targets on handwritten rows, and for preparation job outputs."""

import json

import pandas as pd
import pytest
from pytest import approx

from tamiz.functions import sql, text
from tamiz.operators import cleaning, columns, features, profiling
from tamiz.operators.fitted import ClipBounds, FillValues, Scaling
from tamiz.plans import labels
from tamiz.runtime import create_local_dataframe
from tests.support import write_modified_tables, read_report, with_values


def _collect_values(df, expression: str) -> list:
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "a\\b",
        "${x}",
        "`",
        "\n",
        "",
        "ñ\U0001f600",
        0.1,
        -1e-320,
        float("inf"),
        2**40,
        True,
        None,
    ]
    assert (
        columns.aggregate(spark.range(1), [sql.literal(value) for value in values])
        == values
    )


def test_column_names_are_normalised_consistently_in_schemas_and_data(spark):
    headers = [" Edad años ", "a \xa0b", "I.M.C.", "x%"]
    expected = ["Edad_aos", "a_b", "IMC", "x"]
    assert (
        cleaning.normalize_names(spark.sql("SELECT 1, 2, 3, 4").toDF(*headers)).columns
        == expected
    )
    assert (
        _collect_values(
            create_local_dataframe(spark, zip(headers), "header string"),
            text.sanitize_column_name("header"),
        )
        == expected
    )


@pytest.mark.parametrize("headers", [("a b", "A_B"), ("#", "b")])
def test_rejects_duplicate_or_empty_normalised_column_names(spark, headers):
    with pytest.raises(ValueError, match="clash or vanish"):
        cleaning.normalize_names(spark.sql("SELECT 1, 2").toDF(*headers))


def test_deduplicates_before_trimming(spark):
    rows = [("a", None), ("a", float("nan")), ("\t a \n", None), ("  ", 1.0)]
    cleaned_df = cleaning.clean_rows(
        create_local_dataframe(spark, rows, "word string, x double")
    )
    assert sorted(cleaned_df.collect(), key=str) == [
        ("a", None),
        ("a", None),
        (None, 1.0),
    ]


def test_row_hashes_distinguish_same_values_in_different_columns(spark):
    rows = [("a", None), (None, "a"), ("", "a"), ("a", ""), (None, None), ("a", None)]
    profile = profiling.profile_table(
        create_local_dataframe(spark, rows, "left string, right string")
    )
    assert profile.totals() == {
        "n_rows": 6,
        "n_cols": 2,
        "n_duplicates": 1,
        "n_nulls": 5,
    }


def test_string_column_is_cast_only_if_all_values_are_numeric(spark):
    rows = [
        ("1,5", "1,5", "nan", None),
        ("2", "abc", "1", None),
        (None, None, None, None),
    ]
    df = create_local_dataframe(
        spark, rows, "good string, mixed string, word string, empty string"
    )
    assert cleaning.numeric_text_columns(df) == ["good"]
    assert _collect_values(cleaning.parse_numbers(df, ["good"]), "good") == [
        1.5,
        2.0,
        None,
    ]


def test_fitted_transformers_apply_to_new_rows_after_reload(spark, tmp_path):
    rows = [
        (1.0, 5.0, "b"),
        (2.0, 5.0, "a"),
        (4.0, 5.0, "b"),
        (9.0, 5.0, "a"),
        (100.0, 5.0, None),
    ]
    train_df = create_local_dataframe(spark, rows, "x double, flat double, kind string")
    new_df = create_local_dataframe(
        spark, [(None, 7.0, None), (50.0, None, "z")], train_df.schema
    )

    def reload_and_apply(transformer):
        transformer.save(spark, f"{tmp_path}/fitted.json")
        return type(transformer).load(spark, f"{tmp_path}/fitted.json").apply(new_df)

    assert reload_and_apply(ClipBounds.fit(train_df, 1.0)).collect() == [
        (None, 5.0, None),
        (16.0, None, "z"),
    ]
    assert reload_and_apply(FillValues.fit(train_df)).collect() == [
        (4.0, 7.0, "a"),
        (50.0, 5.0, "z"),
    ]
    scaled_df = reload_and_apply(Scaling.fit(train_df, ["x", "flat"]))
    assert _collect_values(scaled_df, "coalesce(x, flat)") == approx(
        [2.0, (50 - 23.2) / 38.498831]
    )


def test_clinical_feature_edge_cases(spark):
    ages = [30.0, 30.5, 45.0, 60.0, 61.0, None]
    rows = [(age, 80.0, 200.0 * (i > 0)) for i, age in enumerate(ages)]
    result = features.add_clinical_features(
        create_local_dataframe(spark, rows, "Edad double, Weight double, HEIGHT double")
    )
    assert _collect_values(result, "age_bin") == [
        "<=30",
        "31-45",
        "31-45",
        "46-60",
        "60+",
        None,
    ]
    assert _collect_values(result, "bmi") == [None] + [20.0] * 5
    assert features.add_clinical_features(spark.range(1)).columns == ["id"]


def test_one_hot_encoding_drops_first_category_and_is_case_sensitive(spark):
    df = create_local_dataframe(spark, zip(["A", None, "F", "f"]), "sex string")
    encoded_df = features.expand_indicators(
        df, profiling.collect_low_cardinality_values(df, ["sex"], 20)
    )
    assert encoded_df.columns == ["sex_F", "sex_f__2"] and encoded_df.collect() == [
        (0, 0),
        (0, 0),
        (1, 0),
        (0, 1),
    ]


def test_reports_target_with_unknown_classes(spark, tiny_dir, tmp_path):
    labels.binarize_targets(spark, tiny_dir, tmp_path)
    rejected = json.loads((tmp_path / "reporting/refused_targets.json").read_text())
    assert (
        list(rejected) == ["cardiabetes_raw.riesgo_cardiovascular"]
        and "Alto" in rejected.popitem()[1]
    )


def test_reports_all_classes_of_rejected_target(spark, tiny_dir, tmp_path):
    classes = [f"nivel {i}" for i in range(50)]
    input_dir = write_modified_tables(
        tiny_dir,
        tmp_path,
        cardiabetes_raw=lambda table: with_values(
            table, "riesgo_cardiovascular", classes
        ),
    )
    labels.binarize_targets(spark, input_dir, tmp_path)
    assert sorted(
        read_report(tmp_path / "reporting/refused_classes.csv").value
    ) == sorted(classes)
