"""Versioned snapshots of the clustering features, their PCA projection and cluster quality metrics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions import sql
from tamiz.operators import cleaning, columns
from tamiz.operators.blocks import Blocks
from tamiz.plans.clustering import fitted_kmeans
from tamiz.runtime import map_concurrently, materialize, create_local_dataframe
from tamiz.settings import DEFAULTS, Settings
from tamiz.sources import files
from tamiz.sources.tables import read_table, write_parquet
from tamiz.sources.versions import VersionStore
from tamiz.sources.workspace import Layer, Workspace
from tamiz.unsupervised.points import Points
from tamiz.unsupervised.projection import principal_axes
from tamiz.unsupervised.quality import Groupings, Quality

__all__ = ["versioned_features_job"]

# Order matters: these columns also break ties between rows with the same record_id and received_at.
FEATURES = ("ap_hi", "ap_lo", "weight", "height", "age")


@dataclass(frozen=True)
class PcaProjection(files.JsonSerializable):
    """A fitted PCA model: the feature means, the first two principal axes and their explained variance ratio."""

    mean: list[float]
    axes: list[list[float]]
    explained_variance: float

    def project(self, df: DataFrame) -> DataFrame:
        """Add the principal components `pc1` and `pc2` and the reconstruction error `squared_distance`."""
        centred = [
            f"({name} - {sql.literal(mean)})" for name, mean in zip(FEATURES, self.mean)
        ]
        pc1, pc2 = (
            " + ".join(
                f"{x} * {sql.literal(loading)}" for x, loading in zip(centred, axis)
            )
            for axis in self.axes
        )
        squared_residuals = (
            f"pow({x} - pc1 * {sql.literal(a)} - pc2 * {sql.literal(b)}, 2)"
            for x, a, b in zip(centred, *self.axes)
        )
        return columns.assign(
            columns.assign(df, {"pc1": pc1, "pc2": pc2}),
            {"squared_distance": " + ".join(squared_residuals)},
        )


@dataclass(frozen=True)
class FeatureVersion:
    """A stored feature version. `model` is None if there are fewer than three distinct points."""

    features: DataFrame
    model: PcaProjection | None
    metrics: dict

    @classmethod
    def load(cls, workspace: Workspace, version: int | None = None) -> "FeatureVersion":
        """Load the given version, or the latest by default."""
        spark = workspace.spark
        version_dir = _get_version_store(workspace).folder_of(version)
        model = (
            PcaProjection.load(spark, f"{version_dir}/model.json")
            if files.exists(spark, f"{version_dir}/model.json")
            else None
        )
        return cls(
            read_table(spark, version_dir, "features"),
            model,
            files.read_json(spark, f"{version_dir}/metrics.json"),
        )


def versioned_features_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the cardiovascular features as of each cut-off date and now, comparing each version with its predecessor.

    Existing versions in the output directory are unchanged, and numbering continues from the latest. Returns each
    new version's counts of added, removed and changed records, and the previous model's reconstruction error on it.
    """
    workspace = Workspace(spark, out_dir)
    records = cleaning.nullify_non_finite(read_table(spark, data_dir, "cardio_raw"))
    store = _get_version_store(workspace)
    snapshots = [
        *(
            records.where(f"received_at < {sql.utc_midnight(cutoff)}")
            for cutoff in settings.version_cutoffs
        ),
        records,
    ]
    drafts = map_concurrently(
        spark,
        lambda snapshot: _write_version(store.draft(), snapshot, settings),
        snapshots,
    )
    rows = map_concurrently(
        spark,
        lambda version: _compare_version(workspace, version),
        [store.publish(draft) for draft in drafts],
    )
    schema = """version int, n_rows bigint, n_added bigint, n_removed bigint, n_changed bigint,
                explained_variance double, previous_model_error double"""
    return create_local_dataframe(spark, rows, schema)


def _get_version_store(workspace: Workspace) -> VersionStore:
    return VersionStore(
        workspace.spark, workspace.path(Layer.FEATURES, "cardio_versions")
    )


def _write_version(version_dir: str, records: DataFrame, settings: Settings) -> str:
    spark = records.sparkSession
    latest = records.groupBy("record_id").agg(
        *sql.columns(row=f"max(struct(received_at, {', '.join(FEATURES)}))")
    )
    features = write_parquet(
        latest.select("record_id", "row.*").drop("received_at").dropna(),
        f"{version_dir}/features.parquet",
    )
    if len(features.select(*FEATURES).distinct().take(3)) == 3:
        axes = principal_axes(
            Blocks.of(
                features.selectExpr("record_id AS id", f"{sql.array(FEATURES)} AS x")
            ),
            2,
        )
        projection = PcaProjection(
            axes.origin.tolist(),
            axes.directions.tolist(),
            float(axes.explained_shares.sum()),
        )
        projection.save(spark, f"{version_dir}/model.json")

    points = Points.of(features, "record_id", standardize=True)
    inertia = None
    quality = Quality()
    if points.n_rows:
        kmeans = fitted_kmeans(
            points, settings.clustering.kmeans_clusters, settings.seed
        )
        labelled = materialize(kmeans.label(points.spread()))
        inertia = kmeans.inertia
        quality = Groupings.of(labelled, points.width, ["cluster"]).quality(
            settings.seed
        )[0]
    files.write_json(
        spark, f"{version_dir}/metrics.json", {"inertia": inertia} | quality.indices()
    )
    return version_dir


def _compare_version(workspace: Workspace, version: int) -> tuple:
    current = FeatureVersion.load(workspace, version)
    empty_version = FeatureVersion(current.features.limit(0), None, {})
    previous = (
        FeatureVersion.load(workspace, version - 1) if version > 1 else empty_version
    )
    feature_struct = f"struct({', '.join(FEATURES)})"
    features = (
        previous.model.project(current.features) if previous.model else current.features
    )
    error = "squared_distance" if previous.model else "double(NULL)"
    current_df = features.selectExpr(
        "record_id", f"{feature_struct} AS new", f"{error} AS error"
    )
    joined = current_df.join(
        previous.features.selectExpr("record_id", f"{feature_struct} AS old"),
        "record_id",
        "full",
    )
    *counts, error = columns.aggregate(
        joined,
        [
            "count(new)",
            "count_if(old IS NULL)",
            "count_if(new IS NULL)",
            "count_if(new != old)",
            "avg(error)",
        ],
    )
    return version, *counts, current.model and current.model.explained_variance, error
