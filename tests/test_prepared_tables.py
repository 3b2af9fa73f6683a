"""Tests comparing ingestion, preparation and profiling results and output files with pandas or hand-computed values."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tamiz.functions.text import WHITE_SPACE
from tamiz.operators.fitted import ClipBounds, FillValues
from tamiz.plans import ingest, preprocessing
from tests.support import (
    write_modified_tables,
    assert_close,
    to_indexed_pandas,
    load,
    with_values,
)


def _read_raw_table(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def _string_columns(pdf: pd.DataFrame) -> list[str]:
    return [
        name
        for name in pdf
        if pdf[name].map(lambda value: isinstance(value, str)).any()
    ]


def _double_columns(pdf: pd.DataFrame) -> list[str]:
    return [
        name for name in pdf.select_dtypes(float) if name not in ("clinic_id", "cardio")
    ]


def _read_trimmed_table(data_dir: str, table: str) -> pd.DataFrame:
    pdf = load(data_dir, table)
    return pdf.assign(
        **{
            name: pdf[name].str.strip(WHITE_SPACE).replace("", None)
            for name in _string_columns(pdf)
        }
    )


def _clip_outliers(pdf: pd.DataFrame, columns_to_cast: list[str]) -> pd.DataFrame:
    for name in columns_to_cast:
        is_number = pdf[name].fillna("").str.fullmatch(r"[+-]?[0-9]+([.,][0-9]+)?")
        pdf[name] = pdf[name].where(is_number).str.replace(",", ".").astype(float)
    q1, q3 = (
        pdf[_double_columns(pdf)].quantile(probability) for probability in (0.25, 0.75)
    )
    return pdf.assign(
        **{
            name: pdf[name].clip(
                4 * q1[name] - 3 * q3[name], 4 * q3[name] - 3 * q1[name]
            )
            for name in q1.index
        }
    )


@pytest.fixture
def one_upload(tiny_dir, tmp_path) -> str:
    # Synthetic CSV upload with messy headers and malformed rows.
    csv_text = '\ufeff Edad años ,"I.M.C.",imc,#,fuma\r\n\r\n41,"22,5",x,,TRUE\r\n7,NA,3\r\n1,2,3,4,5,6\r\n'
    return write_modified_tables(
        tiny_dir,
        tmp_path,
        csv_files=lambda table: with_values(table[:1], "csv_text", [csv_text]),
    )


def test_normalises_csv_headers(spark, one_upload):
    result = to_indexed_pandas(
        ingest.normalize_column_names(spark, one_upload), "position"
    )
    assert result.raw_name.tolist() == [" Edad años ", "I.M.C.", "imc", "#", "fuma"]
    assert result.name.tolist() == ["Edad_aos", "IMC", "imc", "", "fuma"]
    assert result.unusable.tolist() == [False, True, True, True, False]


def test_infers_csv_column_types(spark, one_upload):
    result = to_indexed_pandas(
        ingest.infer_csv_types(spark, one_upload).drop("file_id"), "position"
    )
    expected = [
        ["bigint", 2, 0, 0],
        ["double", 1, 1, 0],
        ["string", 2, 0, 1],
        ["empty", 0, 2, 0],
        ["boolean", 1, 1, 1],
    ]
    assert result.to_numpy().tolist() == expected


def test_merge_keeps_latest_record_version_and_is_idempotent(spark, tiny_dir, tmp_path):
    sort_cols = ["received_at", "ap_hi", "ap_lo", "weight"]
    versions = (
        load(tiny_dir, "cardio_raw")
        .sort_values(sort_cols, na_position="first")
        .groupby(level=0)
    )
    expected = (
        versions.tail(1)[sort_cols]
        .sort_index()
        .assign(first_received_at=versions.received_at.min())
    )
    for _ in range(2):
        assert_close(
            to_indexed_pandas(ingest.merge_corrections(spark, tiny_dir, tmp_path)),
            expected,
        )


def test_clipping_bounds(spark, tiny_dir, tmp_path):
    panel = load(tiny_dir, "lab_panel").pipe(lambda pdf: pdf[_double_columns(pdf)])
    result = to_indexed_pandas(
        preprocessing.iqr_outlier_bounds(spark, tiny_dir, tmp_path),
        "factor",
        "column_name",
    )
    q1 = panel.quantile(0.25)
    q3 = panel.quantile(0.75)
    for factor in (1.5, 3.0):
        lower = q1 - factor * (q3 - q1)
        upper = q3 + factor * (q3 - q1)
        counts = {
            "n": panel.count(),
            "n_below": (panel < lower - 1e-7).sum(),
            "n_above": (panel > upper + 1e-7).sum(),
        }
        stats = {
            "q1": q1,
            "lower_bound": lower,
            "upper_bound": upper,
            "clipped_mean": panel.clip(lower, upper, axis=1).mean(),
        }
        assert_close(result.loc[factor], pd.DataFrame(counts | stats))
        saved = ClipBounds.load(spark, f"{tmp_path}/models/lab_bounds_{factor}.json")
        assert_close(
            pd.DataFrame(saved.bounds).T, pd.DataFrame({0: lower, 1: upper}).dropna()
        )


def test_imputation(spark, tiny_dir, tmp_path):
    pdf = _read_trimmed_table(tiny_dir, "cardiabetes_raw").drop(
        columns=["clinic_id", "visit_date"]
    )
    fill_values = pdf[_double_columns(pdf)].median().to_dict() | {
        name: pdf[name].mode()[0] for name in _string_columns(pdf)
    }
    result = to_indexed_pandas(preprocessing.impute_missing(spark, tiny_dir, tmp_path))
    assert_close(
        result, pdf.fillna(fill_values).assign(n_imputed=pdf.isna().sum(axis=1))
    )
    assert FillValues.load(
        spark, f"{tmp_path}/models/cardiabetes_fill_values.json"
    ).values == approx(fill_values)


def test_preprocessing_by_fold(spark, tiny_dir):
    pdf = (
        load(tiny_dir, "cardiabetes_raw")
        .drop(columns="imc")
        .pipe(lambda pdf: pdf[_double_columns(pdf)])
    )
    result = to_indexed_pandas(
        preprocessing.fold_preprocessing(spark, tiny_dir), "fold", "column_name"
    )
    for fold, held_out in pdf.groupby(pdf.index % 5):
        medians = pdf.drop(held_out.index).median()
        training = pdf.drop(held_out.index).fillna(medians)
        expected = pd.DataFrame(
            {
                "fill_value": medians,
                "train_mean": training.mean(),
                "train_std": training.std(ddof=0),
            }
        )
        expected["held_out_mean"] = (
            held_out.fillna(medians).mean() - expected.train_mean
        ) / expected.train_std
        assert_close(result.loc[fold], expected.assign(n_train=len(training)))


def _histogram(values: pd.Series) -> list[int]:
    values = values.dropna()
    bins = (
        (20 * (values - values.min()) / (values.max() - values.min()))
        .fillna(10)
        .astype(int)
    )
    return np.bincount(bins.clip(upper=19), minlength=20).tolist()
