"""Standalone preprocessing steps, each fitted on a full table and saved for reuse on new data."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions import numeric, sql, text
from tamiz.operators import cleaning, columns, features, quantiles
from tamiz.operators.fitted import OUTLIER_TOLERANCE, ClipBounds, FillValues, Scaling
from tamiz.plans.inputs import (
    METABOLIC_MEASUREMENTS,
    prepare_metabolic_records,
    read_patient_measurements,
)
from tamiz.runtime import (
    run_concurrently,
    limit_partitions,
    materialize,
    create_local_dataframe,
)
from tamiz.settings import DEFAULTS, Settings
from tamiz.sources.tables import read_table
from tamiz.sources.workspace import Layer, Workspace

__all__ = [
    "approx_quartile_bounds",
    "fold_preprocessing",
    "impute_missing",
    "iqr_outlier_bounds",
    "one_hot_encode",
    "standard_scale",
    "yes_no_flags",
]

# Standard interquartile range (IQR) multipliers for mild and extreme outliers.
IQR_FACTORS = (1.5, 3.0)

YES_NO_COLUMNS = ("smoke", "alco", "active")
ENCODED_COLUMNS = ("sexo", "antecedentes", "actividad")


def iqr_outlier_bounds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit exact clipping bounds for every laboratory test and report the effect of clipping at each IQR factor."""
    workspace = Workspace(spark, out_dir)
    panel = read_table(spark, data_dir, "lab_panel")
    names = columns.floating_point_columns(panel)
    summaries = quantiles.summarize_columns(panel, names, (0.25, 0.75))
    rows = []
    for factor in IQR_FACTORS:
        clipper = ClipBounds.of(summaries, factor)
        clipper.save(spark, workspace.path(Layer.MODELS, f"lab_bounds_{factor}.json"))
        for series, (name, summary) in enumerate(summaries.items()):
            rows.append(
                (
                    series,
                    name,
                    factor,
                    summary.n,
                    *summary.quantiles,
                    *clipper.bounds.get(name, (None, None)),
                )
            )
    schema = """series int, column_name string, factor double, n bigint, q1 double, q3 double,
                lower_bound double, upper_bound double"""
    bounds = create_local_dataframe(spark, rows, schema)

    aggregations = sql.columns(
        n_below=f"count_if(lower_bound - value > {OUTLIER_TOLERANCE})",
        n_above=f"count_if(value - upper_bound > {OUTLIER_TOLERANCE})",
        shift=f"avg({numeric.clip('value', 'lower_bound', 'upper_bound')} - q1)",
    )
    values = quantiles.unpivot_finite_values(
        panel, [sql.name(name) for name in names]
    ).join(F.broadcast(bounds), "series")
    report = bounds.join(
        values.groupBy("series", "factor").agg(*aggregations),
        ["series", "factor"],
        "left",
    )
    count_exprs = [f"coalesce({name}, 0) AS {name}" for name in ("n_below", "n_above")]
    return report.selectExpr(
        *bounds.columns[1:], *count_exprs, "q1 + shift AS clipped_mean"
    )


def approx_quartile_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate every laboratory test's quartiles and clipping bounds in one scan, with at most 0.05% rank error."""
    panel = read_table(spark, data_dir, "lab_panel")
    names = columns.floating_point_columns(panel)
    values = limit_partitions(
        quantiles.unpivot_finite_values(panel, [sql.name(name) for name in names])
    )
    aggregations = sql.columns(
        n="count(*)",
        min_value="min(value)",
        max_value="max(value)",
        q=f"percentile_approx(value, array({sql.listed(quantiles.QUARTILES)}), 2000)",
    )
    iqr_margin = f"{sql.literal(settings.iqr_factor)} * (q[2] - q[0])"
    return (
        create_local_dataframe(
            spark, enumerate(names), "series int, column_name string"
        )
        .join(values.groupBy("series").agg(*aggregations), "series", "left")
        .selectExpr(
            "column_name",
            "coalesce(n, 0) AS n",
            "min_value",
            "max_value",
            *(f"q[{index}] AS q{index + 1}" for index in range(3)),
            f"q[0] - {iqr_margin} AS lower_bound",
            f"q[2] + {iqr_margin} AS upper_bound",
        )
    )


def impute_missing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing values in the cardiabetes records: the median for numeric columns and the mode for strings."""
    raw = read_table(spark, data_dir, "cardiabetes_raw")
    records = materialize(cleaning.clean_rows(raw.drop("clinic_id", "visit_date")))
    imputer = FillValues.fit(records)
    imputer.save(
        spark,
        Workspace(spark, out_dir).path(Layer.MODELS, "cardiabetes_fill_values.json"),
    )
    n_imputed = sql.count_true(f"{sql.name(name)} IS NULL" for name in imputer.values)
    return imputer.apply(columns.assign(records, {"n_imputed": n_imputed}))


def yes_no_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text yes/no answers into 1/0 flags, listing unrecognised answers in `unmapped`."""
    raw = read_table(spark, data_dir, "cardio_raw")
    answers = cleaning.trim_text(
        raw.select("record_id", "received_at", *YES_NO_COLUMNS)
    )
    flagged = columns.assign(
        answers, {f"{name}_flag": text.parse_yes_no(name) for name in YES_NO_COLUMNS}
    )
    flag_exprs = [f"{name}_flag AS {name}" for name in YES_NO_COLUMNS]
    unmapped_expr = text.non_empty_array(
        f"IF({name}_flag IS NULL, concat('{name}=', {name}), NULL)"
        for name in YES_NO_COLUMNS
    )
    return flagged.selectExpr(
        "record_id", "received_at", *flag_exprs, f"{unmapped_expr} AS unmapped"
    )


def standard_scale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise each patient measurement to mean 0 and population standard deviation 1."""
    patients = read_patient_measurements(spark, data_dir)
    scaler = Scaling.fit(patients, columns.measurement_columns(patients))
    scaler.save(
        spark, Workspace(spark, out_dir).path(Layer.MODELS, "patient_scaling.json")
    )
    return scaler.apply(patients)


def one_hot_encode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit categories on historical diabetes records and one-hot encode all records; unseen categories map to zeros."""
    raw = read_table(spark, data_dir, "diabetes_raw")
    history = raw.where(f"visit_date < {sql.literal(settings.history_end)}")
    fitted_categories = features.fit_categories(
        cleaning.trim_text(history), ENCODED_COLUMNS
    )
    categories = Workspace(spark, out_dir).write(
        Layer.MODELS, "diabetes_categories", fitted_categories
    )
    records = cleaning.clean_rows(raw.select("record_id", *ENCODED_COLUMNS))
    return features.one_hot(records, categories, ENCODED_COLUMNS).drop(*ENCODED_COLUMNS)


def fold_preprocessing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit imputation and scaling for each fold on the other folds, to prevent leakage from held-out rows.

    A record's fold is its id modulo the number of folds. `held_out_mean` is the mean of the held-out
    rows after preprocessing; a value far from 0 indicates that the folds' distributions differ.
    """
    n_folds = settings.regression.folds
    names = METABOLIC_MEASUREMENTS
    records = prepare_metabolic_records(
        read_table(spark, data_dir, "cardiabetes_raw"), names
    )
    records = materialize(
        records.selectExpr(f"pmod(record_id, {n_folds}) AS fold", *names)
    )
    fold_columns = [(fold, name) for fold in range(n_folds) for name in names]
    aggregations = sql.columns(
        n="count(*)",
        **{name: f"struct(count({name}), coalesce(avg({name}), 0D))" for name in names},
    )
    summaries, fold_stats = run_concurrently(
        spark,
        lambda: quantiles.summarize(
            records,
            [f"IF(fold != {fold}, {name}, NULL)" for fold, name in fold_columns],
            (0.5,),
        ),
        lambda: {
            row.fold: row
            for row in records.groupBy("fold").agg(*aggregations).collect()
        },
    )
    rows = []
    for (fold, name), summary in zip(fold_columns, summaries):
        n_train = sum(
            row.n for other_fold, row in fold_stats.items() if other_fold != fold
        )
        median = mean = std = held_out_mean = None
        if summary.n:
            (median,) = summary.quantiles
            imputed_summary = summary.filled(median, n_train)
            mean = imputed_summary.mean
            std = math.sqrt(imputed_summary.variance)
        if summary.n and fold in fold_stats:
            n_observed, observed_mean = fold_stats[fold][name]
            imputed_mean = (
                median + (observed_mean - median) * n_observed / fold_stats[fold].n
            )
            held_out_mean = (imputed_mean - mean) / (std or 1.0)
        rows.append((fold, name, n_train, median, mean, std, held_out_mean))
    schema = """fold int, column_name string, n_train bigint, fill_value double, train_mean double, train_std double,
                held_out_mean double"""
    return create_local_dataframe(spark, rows, schema)
