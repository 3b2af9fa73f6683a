"""Tests for individual models: exact checks where the optimum is unique, held-out accuracy otherwise."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tamiz.functions.text import WHITE_SPACE
from tamiz.learning import design
from tamiz.learning.model import Model
from tamiz.plans import models
from tamiz.plans.inputs import DIABETES_MEASUREMENTS, METABOLIC_MEASUREMENTS
from tamiz.sources.tables import read_table
from tamiz.streaming.records import stream_model_scoring
from tests import brute_force
from tests.support import (
    write_modified_tables,
    area_under_curve,
    distances,
    to_indexed_pandas,
    load,
    r_squared,
    with_values,
)


def _impute_and_standardize(
    features: pd.DataFrame, is_train: pd.Series
) -> pd.DataFrame:
    imputed = features.fillna(features[is_train].median())
    return (imputed - imputed[is_train].mean()) / imputed[is_train].std(ddof=0).replace(
        0, 1
    )


def _load_diabetes_data(
    data_dir: str, cutoff_date: str | None = None
) -> tuple[pd.DataFrame, pd.Series]:
    """Return preprocessed features for all records and labels for the training records."""
    raw = load(data_dir, "diabetes_raw")
    diagnosis = raw.tipo_diabetes.fillna("").str.strip(WHITE_SPACE)
    is_train = (diagnosis != "") & (
        cutoff_date is None or pd.to_datetime(raw.visit_date) < cutoff_date
    )
    return _impute_and_standardize(raw[list(DIABETES_MEASUREMENTS)], is_train), (
        diagnosis[is_train] != "No diabetes"
    ).astype(int)


def _load_bmi_data(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    raw = load(data_dir, "cardiabetes_raw")
    return (
        _impute_and_standardize(raw[list(METABOLIC_MEASUREMENTS)], raw.imc.notna()),
        raw.imc.dropna(),
    )


def _predict_balanced_logistic(
    x: pd.DataFrame, y: pd.Series, cost: float
) -> np.ndarray:
    x = x.assign(intercept=1)
    x_train = x.loc[y.index].to_numpy()
    weights = cost * len(y) / (2 * y.map(y.value_counts()).to_numpy())
    penalty = np.diag(x.columns != "intercept")
    coefficients = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x_train @ coefficients))
        gradient = x_train.T @ (weights * (p - y.to_numpy())) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            x_train.T * (weights * p * (1 - p)) @ x_train + penalty, gradient
        )
    return 1 / (1 + np.exp(-x.to_numpy() @ coefficients))


def test_logistic_regressions_converge_to_optimum(spark, any_dir):
    (x, y), result = _load_diabetes_data(any_dir), to_indexed_pandas(
        models.logistic_scores(spark, any_dir)
    )
    assert result.label.dropna().tolist() == y.tolist()
    for column, cost in {"p_c01": 0.1, "p_c1": 1, "p_c10": 10}.items():
        assert result[column].to_numpy() == approx(
            _predict_balanced_logistic(x, y, cost), abs=1e-8
        )


def test_streaming_scores_match_model_trained_on_historical_data(spark, any_dir):
    result = to_indexed_pandas(stream_model_scoring(spark, any_dir))
    assert result.probability.to_numpy() == approx(
        _predict_balanced_logistic(*_load_diabetes_data(any_dir, "2025-01-01"), 1),
        abs=1e-8,
    )
    assert (result.predicted == (result.probability >= 0.5)).all()


def test_single_class_returns_null_probabilities_and_fails_streaming(
    spark, tiny_dir, tmp_path
):
    input_dir = write_modified_tables(
        tiny_dir,
        tmp_path,
        diabetes_raw=lambda table: with_values(table, "tipo_diabetes", ["Tipo 1"]),
    )
    assert to_indexed_pandas(models.logistic_scores(spark, input_dir)).p_c1.isna().all()
    with pytest.raises(ValueError, match="Both labels"):
        stream_model_scoring(spark, input_dir)


def test_least_squares_predicts_every_record(spark, any_dir):
    x, y = _load_bmi_data(any_dir)
    coefficients = np.linalg.lstsq(x.loc[y.index], y - y.mean())[0]
    result = to_indexed_pandas(models.least_squares_predictions(spark, any_dir))
    assert result.y_pred.to_numpy() == approx(
        x.to_numpy() @ coefficients + y.mean(), rel=1e-9
    )


def test_ridge_satisfies_normal_equations(spark, any_dir):
    x, y = _load_bmi_data(any_dir)
    x = x.loc[y.index]
    result = to_indexed_pandas(models.ridge_path(spark, any_dir), "alpha", "term")
    for alpha in (0.1, 1, 10):
        coefficients = result.coefficient[alpha]
        residual = y - x @ coefficients[x.columns] - coefficients["intercept"]
        assert (residual @ x).to_numpy() == approx(
            alpha * coefficients[x.columns].to_numpy(), abs=1e-8
        )
        assert result.train_rmse[alpha].to_numpy() == approx(
            np.sqrt((residual**2).mean())
        )


def test_lasso_satisfies_optimality_conditions(spark, any_dir):
    x, y = _load_bmi_data(any_dir)
    x = x.loc[y.index]
    result = to_indexed_pandas(models.lasso_path(spark, any_dir), "alpha", "term")
    for alpha in (0.001, 0.01, 0.1, 1):
        weights = result.coefficient[alpha][x.columns]
        residual = y - x @ weights - result.coefficient[alpha]["intercept"]
        neg_gradient = residual @ x / len(x)
        assert neg_gradient[weights != 0].to_numpy() == approx(
            alpha * np.sign(weights[weights != 0]).to_numpy()
        )
        assert (neg_gradient[weights == 0].abs() <= alpha).all()
        assert result.objective[alpha].to_numpy() == approx(
            (residual**2).mean() / 2 + alpha * weights.abs().sum()
        )
    assert (result.coefficient[1] == 0).any()


def test_regressions_without_training_rows(spark, tiny_dir, tmp_path):
    input_dir = write_modified_tables(
        tiny_dir,
        tmp_path,
        cardiabetes_raw=lambda table: with_values(table, "imc", [np.inf]),
    )
    assert (
        to_indexed_pandas(models.least_squares_predictions(spark, input_dir))
        .y_pred.isna()
        .all()
    )
    assert (
        models.ridge_path(spark, input_dir).isEmpty()
        and models.knn_regressor(spark, input_dir).isEmpty()
    )


def test_knn_classifier_returns_exact_neighbours(spark, any_dir):
    (x, y), result = _load_diabetes_data(any_dir), to_indexed_pandas(
        models.knn_classifier(spark, any_dir)
    )
    nearest, _ = brute_force.k_nearest(distances(x.drop(y.index), x.loc[y.index]), 11)
    assert np.array_equal(np.vstack(result.neighbours), y.index.to_numpy()[nearest])
    for k in (3, 5, 11):
        assert result[f"score_{k}"].to_numpy() == approx(
            y.to_numpy()[nearest[:, :k]].mean(axis=1)
        )


def test_knn_regressor_with_uniform_and_distance_weights(spark, any_dir):
    (x, y), result = _load_bmi_data(any_dir), to_indexed_pandas(
        models.knn_regressor(spark, any_dir), "k", "record_id"
    )
    for k in (3, 5, 11):
        nearest, dists = brute_force.k_nearest(
            distances(x.drop(y.index), x.loc[y.index]), k
        )
        labels = y.to_numpy()[nearest]
        weights = np.where(dists[:, :1] == 0, dists == 0, 1 / dists.clip(1e-300))
        expected = np.column_stack(
            [
                labels.mean(axis=1),
                np.average(labels, axis=1, weights=weights),
                dists[:, -1],
            ]
        )
        assert result.loc[k].to_numpy() == approx(expected)


@pytest.mark.parametrize(
    ("job", "family", "least_auc"),
    [
        (models.forest_classifier, "rf", 0.85),
        (models.boosted_classifier, "gb", 0.86),
        (models.svm_classifier, "svc", 0.8),
    ],
)
def test_classifiers_generalise_and_score_raw_rows_after_reload(
    spark, data_dir, tmp_path, job, family, least_auc
):
    result = to_indexed_pandas(job(spark, data_dir, tmp_path))
    test = result[result.is_test]
    output_cols = list(result.columns[2:])
    assert result.label.tolist() == _load_diabetes_data(data_dir)[1].tolist() and len(
        test
    ) == -(-len(result) // 5)
    for column in output_cols:
        assert (
            result[column].between(0, 1).all()
            and area_under_curve(test.label, test[column]) >= least_auc
        )

    raw_df = (
        read_table(spark, data_dir, "diabetes_raw")
        .distinct()
        .withColumnRenamed("record_id", "id")
    )
    rescored = to_indexed_pandas(
        Model.load(spark, f"{tmp_path}/models/classification_{family}").predict(
            raw_df, output_cols
        )
    )
    assert rescored.loc[result.index].to_numpy() == approx(
        result[output_cols].to_numpy(), abs=1e-12
    )


@pytest.mark.parametrize(
    ("job", "least_r2"),
    [
        (models.forest_regressor, 0.68),
        (models.boosted_regressor, 0.75),
        (models.svm_regressor, 0.55),
    ],
)
def test_regressors_generalise_and_are_independent_of_row_order(
    spark, data_dir, tmp_path, job, least_r2
):
    result = to_indexed_pandas(job(spark, data_dir))
    test = result[result.is_test]
    assert result.y_true.tolist() == _load_bmi_data(data_dir)[1].tolist()
    assert all(
        r_squared(test.y_true, test[column]) >= least_r2
        for column in result.columns[2:]
    )

    reversed_dir = write_modified_tables(
        data_dir, tmp_path, cardiabetes_raw=lambda table: table[::-1]
    )
    pd.testing.assert_frame_equal(
        to_indexed_pandas(job(spark, reversed_dir)), result, rtol=1e-12
    )


@pytest.mark.parametrize(
    ("job", "floors"),
    [
        (models.forest_classifier, {"score": 0.9}),
        (models.boosted_classifier, {"score": 0.91}),
        (models.svm_classifier, {"score_linear": 0.8, "score_rbf": 0.89}),
        (models.forest_regressor, {"y_pred": 0.76}),
        (models.boosted_regressor, {"y_pred": 0.82}),
        (models.svm_regressor, {"pred_linear": 0.66, "pred_rbf": 0.75}),
    ],
)
def test_models_improve_with_ten_times_the_rows(spark, large_dir, job, floors):
    test = to_indexed_pandas(job(spark, large_dir).where("is_test"))
    metric = area_under_curve if "label" in test else r_squared
    assert all(
        metric(test.iloc[:, 0], test[column]) >= min_score
        for column, min_score in floors.items()
    )
    if job in (models.boosted_classifier, models.svm_classifier):
        assert all(
            abs(test[column].mean() - test.label.mean()) <= 0.03 for column in floors
        )


def test_small_final_block_does_not_degrade_boosting(spark, large_dir, monkeypatch):
    monkeypatch.setattr(design, "FEWEST_PER_TASK", 100_000)
    test = to_indexed_pandas(
        models.boosted_regressor(spark, large_dir).where("is_test")
    )
    assert r_squared(test.y_true, test.y_pred) >= 0.862


def test_screening_meets_minimum_metrics_and_saves_thresholds(
    spark, data_dir, tmp_path
):
    result = to_indexed_pandas(
        models.three_dataset_screening(spark, data_dir, tmp_path)
    )
    assert (result[["tp", "fp", "fn", "tn"]].sum(axis=1) == result.n_test).all()
    assert (result.n_test == -(-(result.n_train + result.n_test) // 5)).all()
    assert result.auc.min() >= 0.75 and result.recall.min() >= 0.72
    assert set(result.overall_pass) == {result.meets_goal.sum() >= 2}
    for dataset, threshold in result.threshold.items():
        assert (
            Model.load(spark, f"{tmp_path}/models/{dataset}_screening").threshold
            == threshold
        )
