"""Tests for neighbour search and connected components, with limits lowered to exercise the large-table code paths."""

import numpy as np
import pytest
from tamiz.operators import blocks, cells, components, joins, neighbours, spatial
from tests.support import distances, to_indexed_pandas, create_points_dataframe


def _make_point_datasets() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    theta = np.linspace(1, 40, 500) ** 0.5 * 3
    spiral = np.column_stack([theta * np.cos(theta), theta * np.sin(theta)])
    blobs = rng.normal(size=(600, 3)) * 1.3 + 6 * rng.integers(3, size=(600, 1))
    return {
        "lattice with ties": rng.integers(30, size=(700, 2)).astype(float),
        "two spirals": rng.permutation(np.vstack([spiral, -spiral])),
        "a third are copies": rng.permutation(
            np.vstack([blobs, np.tile(blobs[:1], (300, 1)), [[1e4, 0, 0]]])
        ),
    }


def _make_points_with_categories(n_points: int) -> np.ndarray:
    rng = np.random.default_rng(n_points)
    return np.hstack(
        [
            rng.normal(size=(n_points, 3)),
            *np.eye(4)[rng.integers(4, size=(3, n_points))],
        ]
    )


def test_cells_visited_per_query_stay_bounded_with_10x_points(spark, monkeypatch):
    monkeypatch.setattr(spatial, "MOST_PER_CELL", 200)
    cells_per_query = []
    for x in (_make_points_with_categories(3000), _make_points_with_categories(30_000)):
        points = create_points_dataframe(spark, x, fold=np.zeros(len(x), np.int32))
        index = spatial.CellIndex.of(points)
        radii = np.sort(distances(x[:200], x))[:, 7]
        cells_per_query.append(
            len(
                index.tightened(index.with_home(points)).cells_reached(
                    0, x[:200], radii
                )[0]
            )
            / 200
        )
    assert cells_per_query[1] <= 1.25 * cells_per_query[0] and max(cells_per_query) <= 4


def test_connected_components_handles_skewed_high_degree_nodes(spark, monkeypatch):
    monkeypatch.setattr(components, "LOCAL_EDGES", 900)
    monkeypatch.setattr(joins, "ROWS_PER_KEY", 50)
    edges = spark.range(1, 1001).selectExpr("IF(id % 2 = 0, 0, 2001) AS a", "id AS b")
    actual = to_indexed_pandas(components.connected_components(edges))
    assert (
        len(actual) == 1002
        and actual.component.nunique() == 2
        and (actual.component % 2 == actual.index % 2).all()
    )
