"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pytest import approx

TABLES = (
    "clinics",
    "diabetes_raw",
    "cardio_raw",
    "cardiabetes_raw",
    "csv_files",
    "model_input_table",
    "lab_panel",
    "risk_scores",
    "imc_estimates",
    "cv_folds",
)
PATIENT_MEASUREMENTS = ["edad", "imc", "glucosa", "hba1c", "pas", "colesterol_total"]


def run_duckdb(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles to about eight digits."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [_sort_key(row[name]) for name in sort_columns],
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _sort_key(value) -> str:
    if isinstance(value, datetime):
        return str(value.timestamp())
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return type(actual) is type(expected) and actual == expected


def load(data_dir: str, table_name: str) -> pd.DataFrame:
    """Load a source table's distinct rows, indexed by its first column, with non-finite values as NaN."""
    pdf = (
        pd.read_parquet(f"{data_dir}/{table_name}.parquet")
        .replace([np.inf, -np.inf], np.nan)
        .drop_duplicates()
    )
    return pdf.set_index(pdf.columns[0]).sort_index()


def read_patients(data_dir: str, standardize: bool = True) -> pd.DataFrame:
    complete_cases = load(data_dir, "model_input_table")[PATIENT_MEASUREMENTS].dropna()
    return (
        (complete_cases - complete_cases.mean())
        / complete_cases.std(ddof=0).replace(0, 1)
        if standardize
        else complete_cases
    )


def to_indexed_pandas(df: DataFrame, *keys: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, indexed and sorted by `keys` (the first column by default)."""
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(keys or df.columns[:1]), verify_integrity=True)
        .sort_index()
    )


def assert_close(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert that the indexes match in any order and the expected columns are approximately equal."""
    assert sorted(actual.index) == sorted(expected.index)
    for name, expected_values in expected.items():
        actual_values = actual[name].loc[expected.index]
        if pd.api.types.is_float_dtype(expected_values):
            assert actual_values.to_numpy(float) == approx(
                expected_values.to_numpy(), rel=1e-7, abs=1e-7, nan_ok=True
            ), name
        else:
            assert actual_values.tolist() == expected_values.tolist(), name


def read_report(report_dir: Path) -> pd.DataFrame:
    """Read a report from a directory of CSV or JSON Lines part files."""
    part_files = sorted(report_dir.glob("part-*"))
    return pd.concat(
        (
            pd.read_csv(path)
            if report_dir.suffix == ".csv"
            else pd.read_json(path, lines=True)
        )
        for path in part_files
    )


def write_modified_tables(
    source_dir: str, output_dir: Path, **transforms: Callable[[pa.Table], pa.Table]
) -> str:
    """Copy all source tables to `output_dir`, applying `transforms` by table name, and return its path."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            transforms[name](table) if name in transforms else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def with_values(table: pa.Table, column_name: str, values: Sequence) -> pa.Table:
    """Return the table with one column's values replaced by `values`, repeated as needed."""
    column = pa.array(
        [values[i % len(values)] for i in range(len(table))], table[column_name].type
    )
    return table.set_column(table.column_names.index(column_name), column_name, column)


def create_points_dataframe(
    spark: SparkSession, x: np.ndarray, **extra_columns: Sequence
) -> DataFrame:
    """Create a DataFrame with one point per matrix row, using the row index as `id`."""
    columns = {"id": np.arange(len(x)), "x": pa.array(list(x), pa.list_(pa.float64()))}
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    other_points = np.asarray(other_points)
    return np.array(
        [
            np.sqrt(((other_points - point) ** 2).sum(axis=1))
            for point in np.asarray(points)
        ]
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels == 1].mean() - (n_positive + 1) / 2) / (
        len(labels) - n_positive
    )


def r_squared(truth: pd.Series, predicted: pd.Series) -> float:
    return 1 - ((truth - predicted) ** 2).mean() / truth.var(ddof=0)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
