"""Exact top-k search by integer inner product, using a pivot table (Micó, Oncina and Vidal, 1994).

Distances from every vector to a set of pivots are precomputed. By the triangle inequality, the maximum difference
between a query's and a candidate's pivot distances is a lower bound on the distance d between them, which gives
an upper bound on their inner product (|q|^2 + |x|^2 - d^2) / 2. Candidates are scored in descending order of that
bound, until none of the rest can reach the k-th best score. The search terminates early for vectors near a
low-dimensional manifold; for uniformly distributed vectors, nearly all candidates are scored.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions import vectors
from tamiz.runtime import stage, task_count

N_PIVOTS = 32

# Number of vectors sampled for pivot selection. The choice of pivots affects only performance.
PIVOT_SAMPLE = 2048

# Approximate maximum number of values per block. A task holds one query block and one candidate block.
BLOCK_NUMBERS = 4_000_000

# Approximate number of query-candidate pairs per batch when computing score bounds.
_GROUP_PAIRS = 1 << 17
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each `embedding` to an integer `vector` using floor(scale * x), and return it with its `vec_id`.

    Drops null vectors, vectors with a null or non-finite component, and vectors whose norm is so large that an
    inner product could overflow 64 bits.
    """
    squared_norm_expr = (
        f"aggregate(embedding, 0D, (total, x) -> total + pow({scale} * double(x), 2))"
    )
    valid_embeddings = embeddings.where(f"{squared_norm_expr} < 9e18")
    return valid_embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def top_k(
    candidates: DataFrame, queries: DataFrame, k: int = 5, n_pivots: int = N_PIVOTS
) -> DataFrame:
    """Return each query's top k candidates by inner product: `query_id`, `rank` (one-based), `vec_id` and `score`.

    Both inputs must have the schema returned by `quantize`. A query never matches its own id, and gets fewer than
    k rows if there are not enough candidates. Ties are broken by smallest id. Shorter vectors are zero-padded. Rows
    with a null id or vector are ignored, and rows with the same id are deduplicated to the lexicographically
    smallest vector. Empty input produces empty output.
    """
    if k < 1 or n_pivots < 1:
        raise ValueError("k and the number of pivots must be at least 1.")
    spark = candidates.sparkSession
    candidates, queries = _deduplicate_by_id(candidates), _deduplicate_by_id(queries)
    (n_candidates, max_candidate_dim), (n_queries, max_query_dim) = (
        side.selectExpr("count(*)", "nvl(max(size(vector)), 0)").first()
        for side in (candidates, queries)
    )
    dim = max(max_candidate_dim, max_query_dim, 1)
    padded_expr = f"vector || array_repeat(0L, {dim} - size(vector)) AS vector"
    candidates, queries = candidates.selectExpr(
        "vec_id", padded_expr
    ), queries.selectExpr("vec_id", padded_expr)
    sample = candidates.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE).toArrow()
    pivots = farthest_first(
        vectors.to_matrix(sample["vector"]) if len(sample) else np.zeros((1, dim)),
        n_pivots,
    )

    def add_pivot_distances(side: DataFrame) -> DataFrame:
        return vectors.append_columns(
            side,
            lambda batch: [pivot_distances(vectors.to_matrix(batch["vector"]), pivots)],
            "distances array<float>",
        )

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return (
            search_block(query_block, candidate_block, k)[0]
            if len(query_block) and len(candidate_block)
            else _RESULT_SCHEMA.empty_table()
        )

    block_rows = max(1, BLOCK_NUMBERS // (dim + len(pivots)))
    n_query_blocks = max(1, math.ceil(n_queries / block_rows))
    n_candidate_blocks = task_count(spark, n_candidates, 1000, block_rows)
    tiles_expr = f"transform(sequence(0, {n_candidate_blocks - 1}), j -> pmod(xxhash64(vec_id), {n_query_blocks}) * {n_candidate_blocks} + j)"
    query_tiles = add_pivot_distances(queries).selectExpr(
        "*", f"explode({tiles_expr}) AS tile"
    )
    tiles_expr = f"transform(sequence(0L, {n_query_blocks - 1}), i -> i * {n_candidate_blocks} + pmod(xxhash64(vec_id), {n_candidate_blocks}))"
    candidate_tiles = add_pivot_distances(candidates).selectExpr(
        "*", f"explode({tiles_expr}) AS tile"
    )
    # Tiles are small but compute-heavy, so repartition explicitly to keep AQE from coalescing partitions by size.
    query_tiles, candidate_tiles = (
        side.repartition(3 * n_query_blocks * n_candidate_blocks, "tile").groupBy(
            "tile"
        )
        for side in (query_tiles, candidate_tiles)
    )
    tile_results = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return tile_results.selectExpr("query_id", rank_expr, "vec_id", "score").where(
        f"rank <= {k}"
    )


def farthest_first(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots greedily, each as far as possible from the sample mean and all previous pivots."""
    min_distances = pivot_distances(sample, sample.mean(axis=0, keepdims=True))[:, 0]
    pivot_indices = []
    for _ in range(min(n_pivots, len(sample))):
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, pivot_distances(sample, sample[pivot_indices[-1:]])[:, 0]
        )
    return sample[pivot_indices]


def pivot_distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = [
        vectors.squared_norms(rows - pivot) for pivot in pivots.astype(np.float64)
    ]
    return np.sqrt(np.column_stack(squared_distances)).astype(np.float32)


def search_block(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[pa.Table, int]:
    """Return each query's top k matches in one block of the pivot table, and the number of pairs scored."""
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_vectors, candidate_vectors = vectors.to_matrix(
        queries["vector"]
    ), vectors.to_matrix(candidates["vector"])
    query_distances = vectors.to_matrix(queries["distances"])
    pivot_table = vectors.to_matrix(candidates["distances"]).T.copy()
    query_sq_norms, candidate_sq_norms = (
        vectors.squared_norms(matrix.astype(np.float64))
        for matrix in (query_vectors, candidate_vectors)
    )
    # Allow for rounding error in the float32 distances, so an upper bound never falls below the true score.
    tolerance = 1e-6 * (
        float(max(pivot_table.max(), query_distances.max())) ** 2
        + query_sq_norms.max()
        + candidate_sq_norms.max()
    )
    # Float multiplication is faster, and is exact as long as partial sums stay within the type's exact integer range.
    max_sq_norm = max(query_sq_norms.max(), candidate_sq_norms.max())
    exact_dtype = (
        np.float32
        if max_sq_norm < 2**24
        else np.float64 if max_sq_norm < 2**53 else np.int64
    )
    query_vectors, candidate_vectors = query_vectors.astype(
        exact_dtype
    ), candidate_vectors.astype(exact_dtype)

    results = []
    n_scored = 0
    batch_size = max(1, _GROUP_PAIRS // len(candidate_ids))
    for start in range(0, len(query_vectors), batch_size):
        batch = slice(start, start + batch_size)
        distance_bounds = _max_pivot_differences(
            query_distances[batch], pivot_table
        ).astype(np.float64)
        score_bounds = (
            query_sq_norms[batch, None] + candidate_sq_norms - distance_bounds**2
        ) / 2 + tolerance
        for query_id, query, upper_bounds in zip(
            query_ids[batch], query_vectors[batch], score_bounds
        ):
            order = np.argsort(-upper_bounds)
            top_indices, scores, n = _score_in_order(
                query,
                candidate_vectors,
                candidate_ids,
                order[candidate_ids[order] != query_id],
                upper_bounds,
                k,
            )
            results.append(
                np.column_stack(
                    [
                        np.full(len(top_indices), query_id),
                        candidate_ids[top_indices],
                        scores,
                    ]
                )
            )
            n_scored += n
    return pa.table(list(np.concatenate(results).T), _RESULT_SCHEMA), n_scored


def _max_pivot_differences(
    query_distances: np.ndarray, table: np.ndarray
) -> np.ndarray:
    max_diff = np.zeros((len(query_distances), table.shape[1]), np.float32)
    diff = np.empty_like(max_diff)
    for query_to_pivot, candidate_to_pivot in zip(query_distances.T, table):
        np.subtract(query_to_pivot[:, None], candidate_to_pivot, out=diff)
        np.maximum(max_diff, np.abs(diff, out=diff), out=max_diff)
    return max_diff


def _score_in_order(
    query: np.ndarray,
    candidate_vectors: np.ndarray,
    ids: np.ndarray,
    order: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Score candidates in batches of doubling size, stopping once the next upper bound is below the k-th score.

    A bound equal to the k-th score does not stop the search, since that candidate could still win the tie-break.
    """
    top_indices = np.empty(0, np.intp)
    scores = np.empty(0, np.int64)
    n_scored = 0
    while n_scored < len(order) and (
        len(top_indices) < k or upper_bounds[order[n_scored]] >= scores[-1]
    ):
        batch = order[n_scored : max(2 * n_scored, 64)]
        n_scored += len(batch)
        batch_scores = (candidate_vectors.take(batch, axis=0) @ query).astype(np.int64)
        if len(top_indices) == k:
            batch = batch[batch_scores >= scores[-1]]
            batch_scores = batch_scores[batch_scores >= scores[-1]]
        top_indices = np.append(top_indices, batch)
        scores = np.append(scores, batch_scores)
        top_order = np.lexsort([ids[top_indices], -scores])[:k]
        top_indices = top_indices[top_order]
        scores = scores[top_order]
    return top_indices, scores, n_scored


def _deduplicate_by_id(side: DataFrame) -> DataFrame:
    rows = side.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    rows = rows.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return stage(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")))
