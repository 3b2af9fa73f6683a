"""Jobs that derive binary labels from recorded diagnoses and measurements."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions import sql, text
from tamiz.operators import cleaning, columns, targets
from tamiz.runtime import map_concurrently, materialize, union_all
from tamiz.sources.tables import read_table
from tamiz.sources.workspace import Workspace

__all__ = ["binarize_targets", "cardio_proxy_target"]

log = logging.getLogger(__name__)

CANDIDATE_TARGETS = (
    "diabetes_raw.tipo_diabetes",
    "cardio_raw.cardio",
    "cardiabetes_raw.diabetes",
    "cardiabetes_raw.riesgo_cardiovascular",
)


def cardio_proxy_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a cardiovascular risk label from blood pressure, cholesterol and glucose, for undiagnosed records.

    A record is at risk if any measurement is at or above its threshold. Missing measurements don't count as high.
    """
    records = cleaning.nullify_non_finite(read_table(spark, data_dir, "cardio_raw"))
    thresholds = targets.risk_measurements(records)
    if not thresholds:
        raise ValueError(
            "cardio_raw has no blood pressure, cholesterol or glucose column."
        )
    count_exprs = sql.columns(
        n_measured=sql.count_true(
            f"{measurement} IS NOT NULL" for measurement in thresholds
        ),
        n_met=sql.count_true(
            f"{measurement} >= {threshold}"
            for measurement, threshold in thresholds.items()
        ),
    )
    deduplicated = cleaning.count_row_copies(
        records, "record_id", "received_at", *count_exprs
    ).drop("copies")
    return deduplicated.selectExpr("*", "int(n_met > 0) AS cardio_proxy")


def binarize_targets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each candidate target's classes to 0/1 labels with balanced class weights.

    A target that can't be mapped safely gets null labels. Its first few classes are written
    to a JSON report and the full list to a CSV report.
    """
    rejected_targets = {}

    def binarize(target: str) -> DataFrame:
        table, column = target.split(".")
        values = read_table(spark, data_dir, table).selectExpr(
            f"{text.trimmed(f'string({column})')} AS value"
        )
        counts = materialize(
            values.groupBy("value").agg(*sql.columns(n="count(*)"))
        ).dropna()
        try:
            label_expr = targets.binary_label(counts, "value")
        except targets.NotBinaryError as error:
            log.warning(
                "%s can't be mapped to 0/1; its classes include %s",
                target,
                error.classes,
            )
            rejected_targets[target], label_expr = error.classes, "int(NULL)"
        labelled = counts.selectExpr(
            f"{sql.literal(target)} AS target", "value", "n", f"{label_expr} AS label"
        )
        class_sizes = columns.aggregate(
            labelled,
            [f"coalesce(sum(IF(label = {label}, n, 0)), 0)" for label in (0, 1)],
        )
        weights = {
            label: sum(class_sizes) / (2 * size)
            for label, size in enumerate(class_sizes)
            if size
        }
        return labelled.selectExpr(
            "*", f"double({sql.lookup('label', weights)}) AS class_weight"
        )

    label_mappings = union_all(map_concurrently(spark, binarize, CANDIDATE_TARGETS))
    workspace = Workspace(spark, out_dir)
    workspace.report_json("refused_targets", rejected_targets)
    workspace.report_csv(
        "refused_classes",
        label_mappings.where("label IS NULL").select("target", "value", "n"),
    )
    return label_mappings
