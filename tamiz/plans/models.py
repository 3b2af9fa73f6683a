"""Jobs that train individual models for diabetes classification and body mass index regression."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions import clinical, sql, text
from tamiz.learning import linear
from tamiz.learning.design import Task, fit_folds, training_design, vectorize
from tamiz.learning.knn import neighbour_mean
from tamiz.learning.model import fit_model
from tamiz.operators import cleaning, columns, evaluation, splitting
from tamiz.operators.fitted import ClipBounds
from tamiz.operators.neighbours import nearest_neighbours
from tamiz.plans import inputs
from tamiz.runtime import map_concurrently, materialize, create_local_dataframe
from tamiz.settings import DATASETS, DEFAULTS, Settings
from tamiz.sources.tables import read_table
from tamiz.sources.workspace import Layer, Workspace

__all__ = [
    "boosted_classifier",
    "boosted_regressor",
    "forest_classifier",
    "forest_regressor",
    "knn_classifier",
    "knn_regressor",
    "lasso_path",
    "least_squares_predictions",
    "logistic_scores",
    "ridge_path",
    "svm_classifier",
    "svm_regressor",
    "three_dataset_screening",
]

FOREST_PARAMS = {"trees": 200, "depth": 8}
BOOSTING_PARAMS = {"trees": 200, "depth": 3, "rate": 0.1}
KERNELS = ("linear", "rbf")
NEIGHBOUR_COUNTS = (3, 5, 11)
LOGISTIC_COSTS = {"p_c01": 0.1, "p_c1": 1.0, "p_c10": 10.0}
RIDGE_ALPHAS = (0.1, 1.0, 10.0)
LASSO_ALPHAS = (0.001, 0.01, 0.1, 1.0)

# SQL that maps each dataset's recorded diagnosis to 0 or 1, or to null if it is neither.
DIAGNOSES = {
    "diabetes": clinical.has_diabetes("tipo_diabetes"),
    "cardio": "IF(cardio IN (0, 1), cardio, NULL)",
    "cardiabetes": sql.lookup(text.strip_whitespace("diabetes"), {"No": 0, "Sí": 1}),
}

_HAS_LABEL = "label IS NOT NULL"
_REGRESSION_TERMS = (*inputs.METABOLIC_MEASUREMENTS, "intercept")


def _read_task_records(
    spark: SparkSession, data_dir: str, task: Task, extra_features: Sequence[str] = ()
) -> DataFrame:
    """Read diabetes (classification) or metabolic (regression) records keyed by `id`, including unlabelled ones."""
    if task is Task.CLASSIFICATION:
        raw = read_table(spark, data_dir, "diabetes_raw")
        records = inputs.prepare_diabetes_records(
            raw, [*inputs.DIABETES_MEASUREMENTS, *extra_features]
        )
    else:
        raw = read_table(spark, data_dir, "cardiabetes_raw")
        records = inputs.prepare_metabolic_records(
            raw, [*inputs.METABOLIC_MEASUREMENTS, *extra_features]
        )
    return materialize(records.withColumnRenamed("record_id", "id"))


def _fit_and_predict(
    workspace: Workspace,
    data_dir: str,
    task: Task,
    family: str,
    output_params: dict[str, dict],
    settings: Settings,
) -> DataFrame:
    """Hold out a test set, fit and save one model configuration per output column, and score all labelled records."""
    spark = workspace.spark
    is_classifier = task is Task.CLASSIFICATION
    records = _read_task_records(spark, data_dir, task, inputs.LIFESTYLE_COLUMNS).where(
        _HAS_LABEL
    )
    split = splitting.train_test_split(
        records,
        "id",
        settings.test_share,
        settings.seed,
        "label" if is_classifier else None,
    )
    model = fit_model(
        records.where(f"{split.part} > 0"),
        task,
        family,
        list(output_params.values()),
        settings.seed,
    )
    model = model.save(spark, workspace.path(Layer.MODELS, f"{task}_{family}"))
    flagged = records.selectExpr("*", f"{split.part} = 0 AS is_test")
    predictions = model.predict(flagged, list(output_params), ["label", "is_test"])
    return predictions.withColumnsRenamed(
        {"id": "record_id", "label": "label" if is_classifier else "y_true"}
    )


def logistic_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every diabetes record with class-balanced logistic regression at three regularisation strengths.

    The probabilities are null unless both classes are present.
    """
    records = _read_task_records(spark, data_dir, Task.CLASSIFICATION)
    if columns.aggregate(records, ["min(label) < max(label)"])[0]:
        param_grid = [{"C": cost} for cost in LOGISTIC_COSTS.values()]
        model = fit_model(
            records.where(_HAS_LABEL),
            Task.CLASSIFICATION,
            "logreg",
            param_grid,
            settings.seed,
        )
        scored = model.predict(records, list(LOGISTIC_COSTS), ["label"])
    else:
        scored = records.selectExpr(
            "id", "label", *(f"double(NULL) AS {name}" for name in LOGISTIC_COSTS)
        )
    return scored.withColumnRenamed("id", "record_id")


def forest_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save a class-balanced random forest for diabetes, and score training and held-out records."""
    output_params = {"score": FOREST_PARAMS}
    return _fit_and_predict(
        Workspace(spark, out_dir),
        data_dir,
        Task.CLASSIFICATION,
        "rf",
        output_params,
        settings,
    )


def boosted_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save gradient-boosted trees for diabetes, and score training and held-out records."""
    output_params = {"score": BOOSTING_PARAMS}
    return _fit_and_predict(
        Workspace(spark, out_dir),
        data_dir,
        Task.CLASSIFICATION,
        "gb",
        output_params,
        settings,
    )


def svm_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save linear and RBF support vector classifiers for diabetes, with calibrated probabilities."""
    output_params = {
        f"score_{kernel}": {"C": 1.0, "kernel": kernel} for kernel in KERNELS
    }
    return _fit_and_predict(
        Workspace(spark, out_dir),
        data_dir,
        Task.CLASSIFICATION,
        "svc",
        output_params,
        settings,
    )


def forest_regressor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save a random forest for body mass index, and predict training and held-out records."""
    output_params = {"y_pred": FOREST_PARAMS}
    return _fit_and_predict(
        Workspace(spark, out_dir),
        data_dir,
        Task.REGRESSION,
        "rf",
        output_params,
        settings,
    )


def boosted_regressor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save gradient-boosted trees for body mass index, and predict training and held-out records."""
    output_params = {"y_pred": BOOSTING_PARAMS}
    return _fit_and_predict(
        Workspace(spark, out_dir),
        data_dir,
        Task.REGRESSION,
        "gb",
        output_params,
        settings,
    )


def svm_regressor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save linear and RBF support vector regressors for body mass index, and predict with both."""
    output_params = {
        f"pred_{kernel}": {"C": 1.0, "epsilon": 0.1, "kernel": kernel}
        for kernel in KERNELS
    }
    return _fit_and_predict(
        Workspace(spark, out_dir),
        data_dir,
        Task.REGRESSION,
        "svr",
        output_params,
        settings,
    )


def _neighbours_of_unlabelled(
    records: DataFrame, zero_constants: bool = False
) -> DataFrame:
    (fold,) = fit_folds(records.where(_HAS_LABEL), zero_constants=zero_constants)
    vectorized = vectorize(records, fold.preprocessor)
    unlabelled = vectorized.where(f"NOT {_HAS_LABEL}").drop("label")
    return nearest_neighbours(
        unlabelled, vectorized.where(_HAS_LABEL), max(NEIGHBOUR_COUNTS)
    )


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each undiagnosed record by the fraction of its exact nearest labelled neighbours that have diabetes."""
    neighbours = _neighbours_of_unlabelled(
        _read_task_records(spark, data_dir, Task.CLASSIFICATION)
    )
    score_exprs = [f"{neighbour_mean(k)} AS score_{k}" for k in NEIGHBOUR_COUNTS]
    scored = neighbours.selectExpr(
        "id AS record_id", "neighbours.id AS neighbours", *score_exprs
    )
    return scored.selectExpr(
        "*", f"int(score_5 >= {evaluation.DEFAULT_THRESHOLD}) AS predicted"
    )


def knn_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each missing body mass index by exact k-NN regression, with uniform and distance weighting."""
    neighbours = _neighbours_of_unlabelled(
        _read_task_records(spark, data_dir, Task.REGRESSION), zero_constants=True
    )
    return neighbours.selectExpr(
        "*", f"explode(array({sql.listed(NEIGHBOUR_COUNTS)})) AS k"
    ).selectExpr(
        "id AS record_id",
        "k",
        f"{neighbour_mean('k')} AS pred_uniform",
        f"{neighbour_mean('k', 'distance')} AS pred_distance",
        "neighbours[least(k, size(neighbours)) - 1].distance AS kth_distance",
    )


def least_squares_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit ordinary least squares for body mass index, save it, and predict every record with the saved model."""
    records = _read_task_records(spark, data_dir, Task.REGRESSION)
    training = records.where(_HAS_LABEL)
    if training.isEmpty():
        predictions = records.selectExpr("id", "label", "double(NULL) AS y_pred")
    else:
        model = fit_model(training, Task.REGRESSION, "linreg", [{}], DEFAULTS.seed)
        saved_model = model.save(
            spark, Workspace(spark, out_dir).path(Layer.MODELS, "regression_linreg")
        )
        predictions = saved_model.predict(records, ["y_pred"], ["label"])
    return predictions.withColumnsRenamed({"id": "record_id", "label": "y_true"})


def _compute_bmi_moments(spark: SparkSession, data_dir: str) -> linear.Moments | None:
    training = _read_task_records(spark, data_dir, Task.REGRESSION).where(_HAS_LABEL)
    folds = fit_folds(training)
    if folds[0].n_rows == 0:
        return None
    with training_design(training, folds, Task.REGRESSION, DEFAULTS.seed) as design:
        return linear.Moments.of(design)[0]


def ridge_path(
    spark: SparkSession, data_dir: str, alphas: Sequence[float] = RIDGE_ALPHAS
) -> DataFrame:
    """Fit the ridge regularisation path for body mass index in one pass and return the standardised coefficients."""
    moments = _compute_bmi_moments(spark, data_dir)
    rows = []
    for alpha in alphas if moments else ():
        coefficients = moments.ridge(alpha)
        rmse = math.sqrt(moments.mean_squared_error(coefficients))
        rows += [(alpha, *term, rmse) for term in zip(_REGRESSION_TERMS, coefficients)]
    return create_local_dataframe(
        spark, rows, "alpha double, term string, coefficient double, train_rmse double"
    )


def lasso_path(
    spark: SparkSession, data_dir: str, alphas: Sequence[float] = LASSO_ALPHAS
) -> DataFrame:
    """Fit the lasso regularisation path for body mass index in one pass, showing which coefficients shrink to zero."""
    moments = _compute_bmi_moments(spark, data_dir)
    rows = []
    for alpha in alphas if moments else ():
        coefficients = moments.lasso(alpha)
        objective = (
            moments.mean_squared_error(coefficients) / 2
            + alpha * abs(coefficients[:-1]).sum()
        )
        rows += [
            (alpha, *term, objective) for term in zip(_REGRESSION_TERMS, coefficients)
        ]
    return create_local_dataframe(
        spark, rows, "alpha double, term string, coefficient double, objective double"
    )


def _evaluate_screening_model(
    workspace: Workspace, raw: DataFrame, dataset: str, settings: Settings
) -> tuple:
    goals = settings.screening
    # Deduplicate on a row digest so that text columns still distinguish rows without being shuffled.
    hash_high, hash_low = columns.digest(raw)
    projected = raw.select(
        *sql.columns(id=hash_high, rest=hash_low, label=DIAGNOSES[dataset]),
        *columns.floating_point_columns(raw),
    )
    records = materialize(projected.where(_HAS_LABEL).distinct())
    split = splitting.train_test_split(
        records, "id, rest", settings.test_share, settings.seed, "label"
    )
    training, test = (
        records.where(f"{split.part} {op} 0").drop("rest") for op in (">", "=")
    )

    bounds = ClipBounds.fit(
        training, settings.iqr_factor, columns.floating_point_columns(raw)
    )
    model = fit_model(
        bounds.apply(training),
        Task.CLASSIFICATION,
        "logreg",
        [{"C": 1.0}],
        settings.seed,
    )
    model = replace(model, bounds=bounds)
    (min_cost_row,) = evaluation.find_min_cost_threshold(
        model.predict(training, ["score"], ["label"]), [], goals
    ).collect()
    model = replace(model, threshold=min_cost_row.threshold)
    model = model.save(
        workspace.spark, workspace.path(Layer.MODELS, f"{dataset}_screening")
    )

    scores = model.predict(test, ["score"], ["label"])
    (metrics,) = evaluation.compute_classification_metrics(
        scores, threshold=model.threshold
    ).collect()
    meets_goal = (
        metrics.recall >= goals.required_recall
        and metrics.precision >= goals.required_precision
    )
    metric_values = [
        metrics[name] for name in ("tp", "fp", "fn", "tn", "recall", "precision", "auc")
    ]
    return (
        dataset,
        split.size(1),
        split.size(0),
        model.threshold,
        *metric_values,
        meets_goal,
    )


def three_dataset_screening(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a risk model per dataset, pick its minimum-cost referral threshold, and check the goals on the test set.

    Clipping, imputation, scaling, the class-balanced logistic regression and its threshold are all
    fitted on the training set only, and are saved together.
    """
    workspace = Workspace(spark, out_dir)

    def evaluate_dataset(dataset: str) -> tuple:
        raw = cleaning.nullify_non_finite(read_table(spark, data_dir, f"{dataset}_raw"))
        return _evaluate_screening_model(workspace, raw, dataset, settings)

    rows = map_concurrently(spark, evaluate_dataset, DATASETS)
    overall_pass = sum(row[-1] for row in rows) >= settings.screening.required_datasets
    schema = """dataset string, n_train bigint, n_test bigint, threshold double, tp bigint, fp bigint, fn bigint,
                tn bigint, recall double, precision double, auc double, meets_goal boolean, overall_pass boolean"""
    return create_local_dataframe(spark, [(*row, overall_pass) for row in rows], schema)
