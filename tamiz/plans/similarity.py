"""Patient nearest-neighbour search and anomaly detection. Distances are computed on standardised measurements."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.operators.neighbours import nearest_neighbours_excluding_self
from tamiz.plans.inputs import read_patient_points
from tamiz.runtime import create_local_dataframe
from tamiz.settings import DEFAULTS, Settings
from tamiz.unsupervised import anomalies

__all__ = [
    "approx_neighbours",
    "isolation_forest_scores",
    "local_outlier_factor",
    "one_class_svm_scores",
]

# The approximate search probes other cells only within this fraction of the exact search radius.
THOROUGHNESS = 0.6

# The isolation score of a point whose average path length equals the expected path length in random data.
BASELINE_ISOLATION_SCORE = 0.5


def approx_neighbours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each patient's approximate nearest neighbours with their exact distances, ranked nearest first."""
    neighbours = nearest_neighbours_excluding_self(
        read_patient_points(spark, data_dir).rows,
        settings.similarity.similar_patients,
        THOROUGHNESS,
    )
    return neighbours.selectExpr(
        "id", "posexplode(neighbours) AS (place, other)"
    ).selectExpr(
        "id AS patient_id",
        "place + 1 AS neighbour_rank",
        "other.id AS neighbour_id",
        "other.distance",
    )


def isolation_forest_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each patient with an isolation forest and flag scores above 0.5 as anomalies."""
    points = read_patient_points(spark, data_dir)
    if not points.n_rows:
        return create_local_dataframe(
            spark, [], "patient_id bigint, anomaly_score double, is_anomaly boolean"
        )
    scores = anomalies.isolation_scores(points, settings.seed)
    return scores.selectExpr(
        "id AS patient_id",
        "anomaly_score",
        f"anomaly_score > {BASELINE_ISOLATION_SCORE} AS is_anomaly",
    )


def local_outlier_factor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each patient's local outlier factor (LOF). Values near 1 indicate inliers."""
    factors = anomalies.local_outlier_factors(
        read_patient_points(spark, data_dir).rows,
        settings.similarity.density_neighbours,
    )
    return factors.withColumnRenamed("id", "patient_id")


def one_class_svm_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each patient with a one-class SVM and flag negative margins as anomalies."""
    points = read_patient_points(spark, data_dir)
    if not points.n_rows:
        return create_local_dataframe(
            spark, [], "patient_id bigint, margin double, is_anomaly boolean"
        )
    margins = anomalies.one_class_svm_margins(
        points, settings.similarity.outside_share, settings.seed
    )
    return margins.selectExpr("id AS patient_id", "margin", "margin < 0 AS is_anomaly")
