"""Input views of the source tables, shared by several jobs.

In diabetes_raw, cardiabetes_raw, risk_scores and imc_estimates, rows with the same id are duplicates.
They are therefore deduplicated after column pruning, which keeps free text out of the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions import clinical
from tamiz.operators import cleaning, columns
from tamiz.sources.tables import read_table
from tamiz.unsupervised.points import Points

DIABETES_MEASUREMENTS = ("edad", "weight", "height", "glucosa")
METABOLIC_MEASUREMENTS = (
    "edad",
    "cintura",
    "pas",
    "pad",
    "hba1c",
    "colesterol_total",
    "trigliceridos",
    "fumador",
)
LIFESTYLE_COLUMNS = ("sexo", "actividad")

# Key columns that identify a risk model, and predicates for the scores that can be evaluated.
RISK_MODEL_KEYS = ("dataset", "model")
HAS_PROBABILITY = "probability BETWEEN 0 AND 1"
HAS_OUTCOME = "outcome IN (0, 1)"


def prepare_diabetes_records(raw: DataFrame, features: Sequence[str] = ()) -> DataFrame:
    """Return one cleaned row per `record_id`, with `label` 1 for diabetes, 0 for none and null if undiagnosed."""
    label_expr = clinical.has_diabetes("tipo_diabetes")
    return cleaning.clean_rows(
        raw.selectExpr("record_id", f"{label_expr} AS label", *features)
    )


def prepare_metabolic_records(
    raw: DataFrame, features: Sequence[str] = ()
) -> DataFrame:
    """Return one cleaned row per `record_id`, with body mass index as a nullable `label`."""
    return cleaning.clean_rows(raw.selectExpr("record_id", "imc AS label", *features))


def read_patient_measurements(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read `patient_id`, `extra_columns` and all numeric measurements, replacing non-finite values with null."""
    patients = cleaning.ensure_key_column(
        read_table(spark, data_dir, "model_input_table"), "patient_id"
    )
    return cleaning.nullify_non_finite(
        patients.select(
            "patient_id", *extra_columns, *columns.measurement_columns(patients)
        )
    )


def read_patient_points(
    spark: SparkSession,
    data_dir: str,
    standardize: bool = True,
    extra_columns: Sequence[str] = (),
) -> Points:
    """Read the patients with no missing measurements as feature vectors."""
    return Points.of(
        read_patient_measurements(spark, data_dir, extra_columns),
        "patient_id",
        standardize,
        extra_columns,
    )


def select_valid_scores(
    scores: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select valid logged probabilities with a known outcome as `score` and `label`, without deduplicating."""
    valid = scores.where(f"{HAS_PROBABILITY} AND {HAS_OUTCOME}")
    return valid.selectExpr(
        "score_id",
        *RISK_MODEL_KEYS,
        "probability AS score",
        "outcome AS label",
        *extra_columns,
    )
