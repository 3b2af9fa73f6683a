"""Brute-force reference implementations of the distance-based algorithms, using the full distance matrix."""

import numpy as np

from tests.support import distances


def k_nearest(dist_matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each row's k nearest columns, ordered by rounded distance, then index."""
    indices = dist_matrix.round(9).argsort(axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(dist_matrix, indices, axis=1)


def nearest_neighbours_excluding_self(
    x: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    dist_matrix = distances(x, x)
    np.fill_diagonal(dist_matrix, np.inf)
    return k_nearest(dist_matrix, min(k, len(dist_matrix) - 1))


def dbscan(
    x: np.ndarray, radius: float, min_points: int
) -> tuple[np.ndarray, np.ndarray]:
    adjacency = distances(x, x) <= radius
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.full(len(adjacency), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] < 0:
            cluster_id, frontier = labels.max() + 1, [start]
            while len(frontier):
                reachable = adjacency[frontier].any(axis=0) & (labels < 0)
                labels[reachable] = cluster_id
                frontier = np.flatnonzero(reachable & is_core)
    return labels, is_core


def outlier_factors(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    neighbours, knn_dists = nearest_neighbours_excluding_self(x, k)
    density = 1 / (
        np.maximum(knn_dists, knn_dists[:, -1][neighbours]).mean(axis=1) + 1e-10
    )
    return knn_dists[:, -1], density[neighbours].mean(axis=1) / density


def silhouettes(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    membership = np.asarray(labels)[:, None] == np.unique(labels)
    dist_sums = distances(x, x) @ membership
    sizes = membership.sum(axis=0)
    cluster_size = membership @ sizes
    intra_dist = dist_sums[membership] / np.maximum(cluster_size - 1, 1)
    inter_dist = np.where(membership, np.inf, dist_sums / sizes).min(axis=1)
    return np.where(
        cluster_size > 1,
        (inter_dist - intra_dist)
        / np.maximum(np.maximum(intra_dist, inter_dist), 1e-300),
        0,
    )


def cluster_separation_indices(
    x: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Return the Davies-Bouldin and Calinski-Harabasz indices."""
    x = np.asarray(x)
    clusters = [x[np.asarray(labels) == label] for label in np.unique(labels)]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    scatters = np.array(
        [
            distances([centroid], cluster).mean()
            for centroid, cluster in zip(centroids, clusters)
        ]
    )
    centroid_dists = distances(centroids, centroids)
    ratios = np.add.outer(scatters, scatters) / np.where(
        centroid_dists > 1e-12, centroid_dists, np.inf
    )
    within_ss = within_cluster_sum_of_squares(x, labels)
    between_ss = len(x) * x.var(axis=0).sum() - within_ss
    return ratios.max(axis=1).mean(), between_ss / (len(clusters) - 1) / (
        within_ss / (len(x) - len(clusters))
    )


def within_cluster_sum_of_squares(x: np.ndarray, labels: np.ndarray) -> float:
    clusters = (
        np.asarray(x)[np.asarray(labels) == label] for label in np.unique(labels)
    )
    return sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)


def ward(x: np.ndarray, n_clusters: int) -> tuple[np.ndarray, list[float]]:
    """Return Ward labels, numbered by first appearance, and all merge heights, using nearest-neighbour chains."""
    centroids = np.array(x, float)
    sizes = np.ones(len(x))
    merges, chain = [], []
    while len(merges) < len(x) - 1:
        chain = chain or [sizes.argmax()]
        a = chain[-1]
        heights = (
            np.sqrt(2 * sizes[a] * sizes / (sizes[a] + sizes))
            * distances([centroids[a]], centroids)[0]
        )
        heights[(sizes == 0) | (np.arange(len(x)) == a)] = np.inf
        if len(chain) < 2 or heights.min() < heights[chain[-2]]:
            chain.append(heights.argmin())
            continue
        b, chain = chain[-2], chain[:-2]
        merges.append((heights[b], a, b))
        centroids[a] += (centroids[b] - centroids[a]) * sizes[b] / (sizes[a] + sizes[b])
        sizes[a], sizes[b] = sizes[a] + sizes[b], 0
    labels = np.arange(len(x))
    for _, a, b in sorted(merges)[: len(x) - n_clusters]:
        labels[np.isin(labels, labels[[a, b]])] = labels[[a, b]].min()
    return np.unique(labels, return_inverse=True)[1], sorted(
        height for height, *_ in merges
    )


def best_inertia(x: np.ndarray, k: int, restarts: int = 15) -> float:
    x, rng, min_inertia = np.asarray(x), np.random.default_rng(0), np.inf
    for _ in range(restarts):
        centroids = [rng.choice(x)]
        while len(centroids) < k:
            squared_dists = distances(centroids, x).min(axis=0) ** 2
            centroids.append(rng.choice(x, p=squared_dists / squared_dists.sum()))
        for _ in range(25):
            labels = distances(centroids, x).argmin(axis=0)
            centroids = [x[labels == label].mean(axis=0) for label in np.unique(labels)]
        min_inertia = min(min_inertia, within_cluster_sum_of_squares(x, labels))
    return min_inertia


def trustworthiness(x: np.ndarray, embedding: np.ndarray, k: int) -> float:
    """Score how well an embedding preserves the k nearest neighbours: 1 if perfect, about 0.5 if random."""
    dist_matrix, n = distances(x, x), len(x)
    np.fill_diagonal(dist_matrix, np.inf)
    ranks = dist_matrix.argsort(axis=1).argsort(axis=1) + 1
    excess_ranks = (
        np.take_along_axis(
            ranks, nearest_neighbours_excluding_self(embedding, k)[0], axis=1
        )
        - k
    )
    return 1 - 2 * excess_ranks.clip(0).sum() / (n * k * (2 * n - 3 * k - 1))
