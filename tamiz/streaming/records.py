"""Streaming jobs for record ingestion, cleaning, feature engineering and scoring."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tamiz.functions import sql
from tamiz.learning.design import Task
from tamiz.learning.model import Model, fit_model
from tamiz.operators import cleaning, columns, features
from tamiz.operators.evaluation import DEFAULT_THRESHOLD
from tamiz.operators.fitted import ClipBounds, FillValues
from tamiz.operators.quantiles import QUARTILES, summarize_columns
from tamiz.plans.inputs import DIABETES_MEASUREMENTS, prepare_diabetes_records
from tamiz.runtime import (
    map_concurrently,
    materialize,
    ensure_min_partitions,
    create_local_dataframe,
)
from tamiz.settings import DEFAULTS, Settings
from tamiz.sources import csv_text, files
from tamiz.sources.schemas import CSV_EXTRACT_SCHEMA
from tamiz.sources.tables import read_table, write_parquet
from tamiz.sources.workspace import Layer, Workspace
from tamiz.streaming.runner import (
    append_to_table,
    deduplicate_stream,
    for_each_batch,
    read_stream,
)

__all__ = [
    "stream_clean_append",
    "stream_csv_ingest",
    "stream_fitted_features",
    "stream_model_scoring",
]


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest each new CSV extract exactly once and return the ingestion ledger for all files.

    Each batch overwrites its own partition of the raw, quarantine and ledger tables, so retries are
    idempotent. The ledger is written last, so every file it lists has been fully ingested.
    """
    workspace = Workspace(spark, out_dir)
    schema = StructType.fromDDL(CSV_EXTRACT_SCHEMA)
    uploads_df = read_stream(spark, data_dir, "csv_files", settings.files_per_batch)
    ledger_path = workspace.path(Layer.REPORTING, "extract_ledger.parquet")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            csv_text.parse_lines(ensure_min_partitions(batch_df), schema)
        )
        outputs = {
            Layer.RAW: csv_text.select_typed_rows(parsed_df, schema),
            Layer.QUARANTINE: csv_text.select_rejected_lines(parsed_df),
        }
        partition = f"streamed_extracts.parquet/batch={batch_id}"
        map_concurrently(
            spark,
            lambda layer: write_parquet(
                outputs[layer], workspace.path(layer, partition)
            ),
            outputs,
        )
        write_parquet(
            csv_text.summarize_file_status(parsed_df), f"{ledger_path}/batch={batch_id}"
        )

    for_each_batch(uploads_df, workspace, "streamed_extracts", write_batch)
    empty_ledger_df = csv_text.summarize_file_status(
        csv_text.parse_lines(
            create_local_dataframe(spark, [], uploads_df.schema), schema
        )
    )
    if not files.exists(spark, ledger_path):
        return empty_ledger_df
    return spark.read.schema(empty_ledger_df.schema).parquet(ledger_path).drop("batch")


def stream_clean_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append new records to the clean cardiovascular table, dropping duplicates however late they arrive.

    The deduplication state stores a 16-byte digest per row instead of the full row and its free text.
    """
    records_df = cleaning.nullify_non_finite(
        read_stream(spark, data_dir, "cardio_raw", settings.files_per_batch)
    )
    digest_exprs = dict(zip(("digest_high", "digest_low"), columns.digest(records_df)))
    clean_df = cleaning.trim_text(
        deduplicate_stream(
            columns.assign(records_df, digest_exprs), list(digest_exprs)
        ).drop(*digest_exprs)
    )
    return append_to_table(
        clean_df, Workspace(spark, out_dir), Layer.CLEAN, "cardio_streamed"
    )


def _fit_once(
    workspace: Workspace, name: str, fit_and_save: Callable[[str], None]
) -> str:
    """Return an artifact's directory, fitting it only on the first run so restarts process rows consistently."""
    artifact_dir = workspace.path(Layer.MODELS, name)
    if not files.exists(workspace.spark, f"{artifact_dir}/fitted.json"):
        fit_and_save(artifact_dir)
        files.publish_json(workspace.spark, f"{artifact_dir}/fitted.json", {})
    return artifact_dir


def stream_fitted_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clip and impute new cardiovascular records using historical statistics, then derive their features."""
    workspace = Workspace(spark, out_dir)

    def fit_and_save(artifact_dir: str) -> None:
        raw_df = read_table(spark, data_dir, "cardio_raw")
        history_df = raw_df.where(
            f"received_at < {sql.utc_midnight(settings.history_end)}"
        )
        summaries = summarize_columns(
            history_df, columns.floating_point_columns(raw_df), QUARTILES
        )
        medians = {
            name: summary.quantiles[1]
            for name, summary in summaries.items()
            if summary.n
        }
        ClipBounds.of(summaries, settings.iqr_factor).save(
            spark, f"{artifact_dir}/bounds.json"
        )
        FillValues(medians).save(spark, f"{artifact_dir}/fills.json")

    artifact_dir = _fit_once(workspace, "cardio_history", fit_and_save)
    bounds = ClipBounds.load(spark, f"{artifact_dir}/bounds.json")
    fill_values = FillValues.load(spark, f"{artifact_dir}/fills.json")
    stream_df = read_stream(spark, data_dir, "cardio_raw", settings.files_per_batch)
    measurements_df = cleaning.nullify_non_finite(
        stream_df.select(
            "record_id", "received_at", *columns.floating_point_columns(stream_df)
        )
    )
    features_df = features.add_clinical_features(
        fill_values.apply(bounds.apply(measurements_df))
    )
    return append_to_table(
        features_df, workspace, Layer.FEATURES, "cardio_streamed_features"
    )


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each new diabetes record once, using a saved logistic regression trained on historical diagnoses."""
    workspace = Workspace(spark, out_dir)

    def fit_and_save(artifact_dir: str) -> None:
        history_df = read_table(spark, data_dir, "diabetes_raw").where(
            f"visit_date < {sql.literal(settings.history_end)}"
        )
        records_df = prepare_diabetes_records(
            history_df, DIABETES_MEASUREMENTS
        ).withColumnRenamed("record_id", "id")
        labelled_df = materialize(records_df.dropna(subset="label"))
        fit_model(
            labelled_df, Task.CLASSIFICATION, "logreg", [{"C": 1.0}], settings.seed
        ).save(spark, artifact_dir)

    model = Model.load(
        spark, _fit_once(workspace, "diabetes_stream_model", fit_and_save)
    )
    stream_df = read_stream(spark, data_dir, "diabetes_raw", settings.files_per_batch)
    scored_df = model.predict(
        stream_df.withColumnRenamed("record_id", "id")
    ).selectExpr(
        "id AS record_id",
        "prediction AS probability",
        f"int(prediction >= {DEFAULT_THRESHOLD}) AS predicted",
    )
    return append_to_table(
        deduplicate_stream(scored_df, ["record_id"]),
        workspace,
        Layer.MODEL_OUTPUT,
        "diabetes_scores",
    )
