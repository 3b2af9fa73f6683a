"""A k-nearest-neighbour join that avoids comparing all pairs.

Each query first searches its home cell, which gives an upper bound on the distance to its k-th neighbour.
It then searches only the other cells within that bound. Within a cell, a local k-d tree prunes the same way.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tamiz.functions import sql, vectors
from tamiz.functions.kdtree import KDTree
from tamiz.operators import spatial
from tamiz.operators.cells import apply_to_cells, cogroup_cells
from tamiz.runtime import run_concurrently, materialize, task_count

# Neighbours are sorted by distance rounded to this many decimals, then by id, so floating-point error doesn't break ties.
DECIMALS = 9
_TIE_TOLERANCE = 2 * 10.0**-DECIMALS

NEIGHBOURS_SCHEMA = (
    "neighbours array<struct<id: bigint, distance: double, label: double>>"
)


def nearest_neighbours(
    queries: DataFrame, points: DataFrame, k: int, radius_factor: float = 1.0
) -> DataFrame:
    """Replace each query's `x` with `neighbours`, its k nearest points in ascending order of distance.

    Both tables have a unique `id` and the vector `x`. Each neighbour has its `id`, `distance` and,
    if the points have one, `label`. If the tables have `fold`, each fold is searched independently, and
    queries in a fold without points are dropped. The result is exact unless `radius_factor` is below 1,
    in which case other cells are searched only if they lie within that fraction of the distance bound.
    """
    if "fold" not in points.columns:
        single_fold_inputs = (
            df.selectExpr("*", "0 AS fold") for df in (queries, points)
        )
        return nearest_neighbours(*single_fold_inputs, k, radius_factor).drop("fold")
    spark = points.sparkSession
    points = points.selectExpr(
        "fold",
        "id",
        "x",
        f"double({'label' if 'label' in points.columns else 0}) AS label",
    )
    index, n_queries = run_concurrently(
        spark, lambda: spatial.CellIndex.of(points), queries.count
    )
    indexed_points = index.with_home(_limit_duplicate_points(points, k))
    if index.is_cut:
        indexed_points = materialize(indexed_points)
        index = index.tightened(indexed_points) if index.has_categories else index

    def search_home_cell(cell_points: pa.Table, cell_queries: pa.Table) -> pa.Table:
        x = vectors.to_matrix(cell_queries["x"])
        neighbours, bounds = search_cell(cell_points, x, k, np.full(len(x), np.inf))
        row, cell = index.cells_reached(
            cell_queries["fold"][0].as_py(), x, bounds * radius_factor + _TIE_TOLERANCE
        )
        is_other_cell = cell != cell_queries["cell"][0].as_py()
        other_cells = vectors.to_list_array(
            cell[is_other_cell], np.bincount(row[is_other_cell], minlength=len(x))
        )
        cell_queries = cell_queries.append_column(
            "neighbours", neighbours
        ).append_column("bound", [bounds])
        return cell_queries.append_column("further", other_cells)

    def search_other_cell(cell_points: pa.Table, cell_queries: pa.Table) -> pa.Table:
        neighbours, _ = search_cell(
            cell_points,
            vectors.to_matrix(cell_queries["x"]),
            k,
            cell_queries["bound"].to_numpy(),
        )
        return cell_queries.append_column("neighbours", neighbours).filter(
            neighbours.value_lengths().to_numpy() > 0
        )

    schema = vectors.extend_schema(
        queries, f"{NEIGHBOURS_SCHEMA}, bound double, further array<bigint>"
    )
    home_results = cogroup_cells(
        indexed_points,
        index.with_home(queries),
        search_home_cell,
        schema,
        index.n_cells,
        n_queries,
    )
    output_schema = vectors.extend_schema(queries.drop("x"), NEIGHBOURS_SCHEMA)
    if not index.is_cut:
        return home_results.select(*map(sql.name, output_schema.names))

    home_results = materialize(home_results)
    probes = home_results.selectExpr(
        "fold", "id", "x", "bound", "explode(further) AS cell"
    )
    schema = vectors.extend_schema(probes.select("fold", "id"), NEIGHBOURS_SCHEMA)
    other_results = cogroup_cells(
        indexed_points, probes, search_other_cell, schema, index.n_cells, n_queries
    )

    n_buckets = task_count(
        spark, n_queries, spatial.MIN_POINTS_PER_CELL, spatial.MOST_PER_CELL
    )
    cell_results = home_results.drop("x", "further").unionByName(
        other_results, allowMissingColumns=True
    )
    cell_results = cell_results.selectExpr(
        "*", f"fold * {n_buckets}L + pmod(hash(id), {n_buckets}) AS cell"
    )
    return apply_to_cells(
        cell_results, partial(_merge_cell_results, k=k), output_schema, n_buckets
    )


def nearest_neighbours_excluding_self(
    points: DataFrame, k: int, radius_factor: float = 1.0
) -> DataFrame:
    """Find each point's k nearest neighbours, excluding itself. Duplicates count as neighbours at distance 0."""
    knn_df = nearest_neighbours(points, points, k + 1, radius_factor)
    exclude_self_sql = (
        f"slice(filter(neighbours, other -> other.id != id), 1, {k}) AS neighbours"
    )
    return knn_df.selectExpr(
        *(sql.name(name) for name in knn_df.columns if name != "neighbours"),
        exclude_self_sql,
    )


def _limit_duplicate_points(points: DataFrame, k: int) -> DataFrame:
    """Keep the k smallest ids in each set of duplicate points, since the rest can never be in a top k.

    Spark also applies the limit before the shuffle, so a large set of duplicates never ends up in one task.
    """
    # The hash lets the sort compare one number instead of whole vectors.
    numbered = points.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY xxhash64(x), fold, x ORDER BY id) AS _copy",
    )
    return numbered.where(f"_copy <= {k}").drop("_copy")


def _merge_cell_results(findings: pa.Table, k: int) -> pa.Table:
    """Merge per-cell results into one row per query. A non-null `bound` identifies the query's home cell row."""
    queries = (
        findings.filter(findings["bound"].is_valid())
        .drop_columns("neighbours")
        .sort_by("id")
    )
    neighbours = findings["neighbours"].combine_chunks()
    query_idx = (
        queries["id"]
        .to_numpy()
        .searchsorted(findings["id"].to_numpy())
        .repeat(neighbours.value_lengths().to_numpy())
    )
    return queries.append_column(
        "neighbours", _select_top_k(query_idx, neighbours.flatten(), len(queries), k)
    )


def _select_top_k(
    query_idx: np.ndarray, candidates: pa.StructArray, n_queries: int, k: int
) -> pa.ListArray:
    """Select the k nearest candidates for each query, breaking ties by id."""
    # Complex numbers sort by their real part, then by their imaginary part.
    sort_keys = query_idx + 1j * candidates.field("distance").to_numpy().round(DECIMALS)
    order = query_idx.argsort(kind="stable")
    order = order[sort_keys[order].argsort(kind="stable")]
    is_tied = np.diff(sort_keys[order]) == 0
    tied = np.flatnonzero(np.append(is_tied, False) | np.append(False, is_tied))
    order[tied] = order[tied][
        np.lexsort(
            (candidates.field("id").to_numpy()[order[tied]], sort_keys[order[tied]])
        )
    ]

    counts = np.bincount(query_idx, minlength=n_queries)
    rank = np.arange(len(order)) - (counts.cumsum() - counts).repeat(counts)
    return vectors.to_list_array(
        candidates.take(order[rank < k]), np.minimum(counts, k)
    )


def search_cell(
    cell: pa.Table, queries: np.ndarray, k: int, radii: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each query's k nearest points in the cell within its search radius, and its updated distance bound."""
    points = vectors.to_matrix(cell["x"]) if len(cell) else queries[:0]
    query_idx, point_idx = _find_candidate_pairs(points, queries, k, radii)
    distance = np.empty(len(query_idx))
    for chunk in vectors.iter_row_slices(len(query_idx), queries.shape[1]):
        deltas = queries.take(query_idx[chunk], axis=0) - points.take(
            point_idx[chunk], axis=0
        )
        distance[chunk] = np.sqrt(vectors.squared_norms(deltas))
    in_radius = distance <= radii[query_idx]
    fields = [
        cell["id"].to_numpy()[point_idx],
        distance,
        cell["label"].to_numpy()[point_idx],
    ]
    candidates = pa.StructArray.from_arrays(fields, ["id", "distance", "label"]).filter(
        in_radius
    )
    neighbours = _select_top_k(query_idx[in_radius], candidates, len(queries), k)

    bounds = radii.copy()
    has_k_neighbours = neighbours.value_lengths().to_numpy() == k
    kth_distance = neighbours.values.field("distance").to_numpy()[
        neighbours.offsets.to_numpy()[1:][has_k_neighbours] - 1
    ]
    bounds[has_k_neighbours] = np.minimum(
        radii[has_k_neighbours], kth_distance + _TIE_TOLERANCE
    )
    return neighbours, bounds


def _find_candidate_pairs(
    points: np.ndarray, queries: np.ndarray, k: int, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, point) index pairs that include each query's k nearest, using fast approximate distances."""
    candidates = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    if len(points) == 0:
        return candidates[0][:2]
    tree = KDTree.build(points, spatial.LOCAL_LEAF_SIZE)
    leaves = dict(vectors.positions_by_value(tree.home(points)))
    query_factors, point_factors = vectors.distance_factors(queries, points)
    error_margin = 1e-13 * vectors.squared_norms(queries)

    def add_tolerance(sq_distances: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        return (
            np.sqrt(np.abs(sq_distances) + error_margin[rows]) * (1 + 1e-12)
            + _TIE_TOLERANCE
        ) ** 2 + error_margin[rows]

    sq_bounds = add_tolerance(radii**2, slice(None))
    top_k = np.full((len(queries), k), np.inf)

    def scan_leaf(leaf: int, leaf_query_idx: np.ndarray) -> None:
        leaf_point_idx = leaves[leaf]
        leaf_factors = point_factors[leaf_point_idx].T
        for chunk in vectors.iter_row_slices(len(leaf_query_idx), len(leaf_point_idx)):
            rows = leaf_query_idx[chunk]
            sq_distances = query_factors.take(rows, axis=0) @ leaf_factors
            has_match = (sq_distances <= sq_bounds[rows, None]).any(axis=1)
            rows = rows[has_match]
            sq_distances = sq_distances[has_match]
            top_k[rows] = np.partition(np.hstack([top_k[rows], sq_distances]), k - 1)[
                :, :k
            ]
            sq_bounds[rows] = np.minimum(
                sq_bounds[rows], add_tolerance(top_k[rows, -1], rows)
            )
            match_idx = np.flatnonzero(sq_distances <= sq_bounds[rows, None])
            row = match_idx // len(leaf_point_idx)
            candidates.append(
                (
                    rows[row],
                    leaf_point_idx[match_idx - row * len(leaf_point_idx)],
                    sq_distances.take(match_idx),
                )
            )

    home_leaves = tree.home(queries)
    for leaf, leaf_query_idx in vectors.positions_by_value(home_leaves):
        scan_leaf(leaf, leaf_query_idx)
    for leaf, leaf_query_idx in tree.reached(queries, sq_bounds):
        scan_leaf(leaf, leaf_query_idx[home_leaves[leaf_query_idx] != leaf])
    query_idx, point_idx, sq_distances = map(np.concatenate, zip(*candidates))
    in_bounds = sq_distances <= sq_bounds[query_idx]
    return query_idx[in_bounds], point_idx[in_bounds]
