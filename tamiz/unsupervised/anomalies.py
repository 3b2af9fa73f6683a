"""Anomaly detection with isolation forest, local outlier factor and one-class SVM."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tamiz.functions import sql, vectors
from tamiz.learning import newton
from tamiz.learning.svm import LANDMARKS, RadialFeatures
from tamiz.operators.blocks import Blocks
from tamiz.operators.joins import skew_aware_join
from tamiz.operators.neighbours import nearest_neighbours_excluding_self
from tamiz.operators.quantiles import summarize
from tamiz.runtime import materialize, task_count
from tamiz.unsupervised.points import Points

ISOLATION_TREES = 100
POINTS_PER_TREE = 256

# Keeps the density finite when all of a point's neighbours are duplicates of it.
_MIN_REACHABILITY_DISTANCE = 1e-10

# Minimum and soft maximum number of (point, neighbour) pairs that a task sorts or aggregates.
MIN_PAIRS_PER_TASK = 50_000
MOST_PAIRS_PER_TASK = 1_000_000

# Smoothing width of the one-class hinge loss, as a fraction of the initial offset.
_HINGE_WIDTH = 0.01
_WARM_START_STEPS = 400


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest (Liu et al., 2008) with one complete tree per row; node i has children 2i + 1 and 2i + 2.

    `lengths` holds each leaf's path length, normalised by the mean path length of a random tree.
    """

    axis: np.ndarray
    cut: np.ndarray
    lengths: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, seed: int) -> "IsolationForest":
        """Fit all trees together, level by level. Each tree uses its own subsample, as the algorithm requires."""
        rng = np.random.default_rng(seed)
        subsample_size = min(POINTS_PER_TREE, len(sample))
        x = np.vstack(
            [
                rng.choice(sample, subsample_size, replace=False)
                for _ in range(ISOLATION_TREES)
            ]
        )
        node = np.arange(ISOLATION_TREES).repeat(subsample_size)
        depths = np.zeros(ISOLATION_TREES)
        axes, thresholds = [], []
        for _ in range(max(1, math.ceil(math.log2(subsample_size)))):
            low, high = np.full((2, len(depths), x.shape[1]), np.nan)
            np.fmin.at(low, node, x)
            np.fmax.at(high, node, x)
            axis = (rng.random(low.shape) * (low < high)).argmax(axis=1)
            low, high = (bounds[np.arange(len(axis)), axis] for bounds in (low, high))
            threshold = np.where(
                low < high, low + rng.random(len(axis)) * (high - low), np.inf
            )
            node = 2 * node + (x[np.arange(len(x)), axis[node]] > threshold[node])
            depths = (depths + (low < high)).repeat(2)
            axes.append(axis.reshape(ISOLATION_TREES, -1))
            thresholds.append(threshold.reshape(ISOLATION_TREES, -1))
        mean_lengths = _mean_path_lengths(subsample_size)
        lengths = (
            (depths + mean_lengths[np.bincount(node, minlength=len(depths))])
            / mean_lengths[-1]
            if subsample_size > 1
            else depths + 1
        )
        return cls(
            np.hstack(axes), np.hstack(thresholds), lengths.reshape(ISOLATION_TREES, -1)
        )

    def score(self, x: np.ndarray) -> np.ndarray:
        total_length = np.zeros(len(x))
        row_offsets = np.arange(len(x)) * x.shape[1]
        for axis, threshold, lengths in zip(self.axis, self.cut, self.lengths):
            node = np.zeros(len(x), np.intp)
            for _ in range(len(threshold).bit_length()):
                node = (
                    2 * node
                    + 1
                    + (x.take(row_offsets + axis.take(node)) > threshold.take(node))
                )
            total_length += lengths.take(node - len(threshold))
        return 2 ** (-total_length / len(self.lengths))


def _mean_path_lengths(max_points: int) -> np.ndarray:
    """Return the expected isolation path length for each sample size from 0 to `max_points`."""
    counts = np.arange(1, max_points + 1)
    return np.append(0, 2 * np.cumsum(1 / counts) - 2)


def isolation_scores(points: Points, seed: int) -> DataFrame:
    """Replace `x` with an isolation forest `anomaly_score` in (0, 1]. Shorter paths give higher scores."""
    sample = (
        points.sample(ISOLATION_TREES * POINTS_PER_TREE, seed).toArrow().sort_by("id")
    )
    forest = IsolationForest.grow(vectors.to_matrix(sample["x"]), seed)
    return vectors.map_vectors(
        points.spread(), lambda x: [forest.score(x)], "anomaly_score double"
    )


def local_outlier_factors(points_df: DataFrame, k: int) -> DataFrame:
    """Compute each point's `k_distance` and local outlier factor `lof` (Breunig et al., 2000) using exact k-NN."""
    knn_df = nearest_neighbours_excluding_self(points_df, k).where(
        "size(neighbours) > 0"
    )
    knn_df = materialize(
        knn_df.selectExpr(
            "id", "neighbours.id AS other", "neighbours.distance AS distance"
        )
    )
    knn_df = knn_df.selectExpr("*", "element_at(distance, -1) AS k_distance")
    # A point whose neighbours are all duplicates of it has a known result. Handle these points here,
    # since they all reference the same neighbours and would skew the joins.
    all_duplicates_expr = "array_max(distance) = 0"
    duplicates_df = knn_df.where(all_duplicates_expr).selectExpr(
        "id", "k_distance", f"1 / {sql.literal(_MIN_REACHABILITY_DISTANCE)} AS density"
    )
    edges_df = knn_df.where(f"NOT {all_duplicates_expr}").selectExpr(
        "id", "k_distance", "inline(arrays_zip(other, distance))"
    )

    n_tasks = task_count(
        points_df.sparkSession,
        k * knn_df.count(),
        MIN_PAIRS_PER_TASK,
        MOST_PAIRS_PER_TASK,
    )

    def join_neighbour_values(values_df: DataFrame) -> DataFrame:
        return skew_aware_join(
            edges_df, values_df, "other", "id", n_tasks=n_tasks
        ).repartition(n_tasks, "id")

    reachability_df = join_neighbour_values(
        knn_df.selectExpr("id AS other", "k_distance AS other_k_distance")
    )
    density_expr = f"1 / (avg(greatest(distance, other_k_distance)) + {sql.literal(_MIN_REACHABILITY_DISTANCE)})"
    density_df = materialize(
        reachability_df.groupBy("id", "k_distance")
        .agg(*sql.columns(density=density_expr))
        .union(duplicates_df)
    )
    neighbour_density_df = join_neighbour_values(
        density_df.selectExpr("id AS other", "density")
    )
    neighbour_density_df = neighbour_density_df.groupBy("id").agg(
        *sql.columns(around="avg(density)")
    )
    joined_df = (
        density_df.repartition(n_tasks, "id")
        .hint("merge")
        .join(neighbour_density_df, "id", "left")
    )
    return joined_df.selectExpr(
        "id", "k_distance", "coalesce(around / density, 1D) AS lof"
    )


def _one_class_loss(
    width: float, margin: np.ndarray, _: None
) -> tuple[np.ndarray, ...]:
    loss, gradient, hessian = newton.soft_hinge(-margin, width)
    return loss, -gradient, hessian


def _compute_warm_start(
    features: np.ndarray, outlier_fraction: float
) -> tuple[np.ndarray, float]:
    """Compute initial weights and offset with Frank-Wolfe. The optimal weights are the outliers' mean features."""
    n_outliers = math.ceil(outlier_fraction * len(features))
    weights = features.mean(axis=0)
    for step in range(_WARM_START_STEPS):
        outliers = features[np.argsort(features @ weights)[:n_outliers]]
        weights += 2 / (step + 3) * (outliers.mean(axis=0) - weights)
    return weights, max(np.quantile(features @ weights, outlier_fraction), 1e-6)


def one_class_svm_margins(
    points: Points, outlier_fraction: float, seed: int
) -> DataFrame:
    """Replace `x` with the `margin` of a one-class SVM (Schölkopf et al., 2001).

    The margin is negative for about `outlier_fraction` of the standardised points. The RBF kernel,
    with gamma = 1 / number of features, uses the same approximation as the other SVMs.
    """
    with Blocks.of(points.spread()) as blocks:
        sample = blocks.sample(8 * LANDMARKS, points.n_rows, seed)[0]
        feature_map = RadialFeatures.around(sample[:LANDMARKS], 1 / points.width)
        weights, offset = _compute_warm_start(
            feature_map(sample).astype(float), outlier_fraction
        )
        loss = partial(_one_class_loss, _HINGE_WIDTH * offset)
        cost = 1 / (outlier_fraction * points.n_rows)
        problem = newton.Problem(
            0, loss, cost, np.append(weights, -offset), feature_map, intercept_cost=1.0
        )
        (coefficients,) = newton.minimize(blocks, [problem], tolerance=1e-4)

    scored_df = vectors.map_vectors(
        points.spread(),
        lambda x: [feature_map.combine(x, coefficients[:-1])],
        "support double",
    )
    scored_df = materialize(scored_df)
    # For the unsmoothed hinge loss, the optimal offset is exactly this quantile.
    (summary,) = summarize(scored_df, ["support"], [outlier_fraction])
    return scored_df.selectExpr(
        "id", f"support - {sql.literal(summary.quantiles[0])} AS margin"
    )
