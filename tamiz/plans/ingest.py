"""Ingestion jobs for the clinics' CSV extracts and record corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tamiz.functions import sql
from tamiz.operators import cleaning
from tamiz.runtime import run_concurrently, materialize, ensure_min_partitions
from tamiz.settings import DEFAULTS, Settings
from tamiz.sources import csv_text
from tamiz.sources.keyed_table import UpsertTable
from tamiz.sources.schemas import CSV_EXTRACT_SCHEMA
from tamiz.sources.tables import read_table
from tamiz.sources.workspace import Layer, Workspace

__all__ = [
    "csv_ingest_job",
    "infer_csv_types",
    "merge_corrections",
    "normalize_column_names",
]

# A record's versions are ordered lexicographically by these columns; the greatest is the current one.
_VERSION_COLUMNS = ("received_at", "ap_hi", "ap_lo", "weight")


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "csv_files"))


def csv_ingest_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the clinics' CSV extracts into one typed raw table and quarantine malformed lines.

    Headers differ between files, so schema columns are matched by normalised name. The table is
    partitioned by dataset; the quarantine stores each rejected line with its rejection reason.
    """
    workspace = Workspace(spark, out_dir)
    schema = StructType.fromDDL(CSV_EXTRACT_SCHEMA)
    lines = materialize(csv_text.parse_lines(_read_uploads(spark, data_dir), schema))
    rows = csv_text.select_typed_rows(lines, schema)
    # Partition directory names can't represent every string, so also keep `dataset` in the data files.
    extracts, _ = run_concurrently(
        spark,
        lambda: workspace.write(
            Layer.RAW,
            "extracts",
            rows.selectExpr("*", "dataset AS table"),
            partition_by="table",
        ),
        lambda: workspace.write(
            Layer.QUARANTINE, "extracts", csv_text.select_rejected_lines(lines)
        ),
    )
    return extracts.drop("table")


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each uploaded file's headers to safe column names and flag unusable ones."""
    return csv_text.header_names(_read_uploads(spark, data_dir))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded file's column types. A column is numeric only if every value is a number."""
    return csv_text.column_types(
        csv_text.parse_lines(_read_uploads(spark, data_dir), StructType())
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each record, along with the time its first version was received."""
    latest_expr = f"max(struct({', '.join(_VERSION_COLUMNS)}))"
    aggregations = sql.columns(
        first_received_at="min(first_received_at)", latest=latest_expr
    )
    return (
        versions.groupBy("record_id")
        .agg(*aggregations)
        .select("record_id", "first_received_at", "latest.*")
    )


def merge_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert each load into a table that holds the latest version of every cardiovascular record.

    The merge uses only max and min aggregates, so it is idempotent and independent of load order.
    """
    raw = cleaning.nullify_non_finite(read_table(spark, data_dir, "cardio_raw"))
    versions = raw.selectExpr(
        "record_id", "received_at AS first_received_at", *_VERSION_COLUMNS
    )
    path = Workspace(spark, out_dir).path(Layer.CLEAN, "cardio_current")
    target_table = UpsertTable(spark, path, versions.schema, latest_versions)
    is_second_load = f"received_at >= {sql.utc_midnight(settings.second_load_from)}"
    target_table.upsert(versions.where(f"NOT {is_second_load}"))
    target_table.upsert(versions.where(is_second_load))
    return target_table.read()
