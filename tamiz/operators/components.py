"""Connected components of a graph of any size and diameter."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tamiz.functions import sql, vectors
from tamiz.operators.joins import skew_aware_join
from tamiz.runtime import broadcast_if_small, materialize

# Graphs with at most this many edges are solved in a single task.
LOCAL_EDGES = 200_000


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to a `component`, identified by one of its nodes.

    Each round contracts every node into the node with the smallest hash among itself and its neighbours.
    This shrinks the graph by a constant factor regardless of diameter (Bögeholz, Brand and Todor, 2020).
    """
    edges = materialize(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if (n_edges := edges.count()) <= LOCAL_EDGES:
        components = vectors.map_batches(
            edges.coalesce(1),
            _solve_partition_components,
            "node bigint, component bigint",
        )
        return broadcast_if_small(materialize(components), 2 * n_edges)

    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    representative_sql = f"min_by(choice, xxhash64({depth}, choice))"
    representatives = materialize(
        candidates.groupBy("node").agg(*sql.columns(component=representative_sql))
    )
    partly_contracted = materialize(
        relabel(edges, "a", representatives, spread_by="b").distinct()
    )
    contracted = relabel(partly_contracted, "b", representatives, spread_by="a")
    return materialize(
        relabel(
            representatives,
            "component",
            connected_components(contracted, depth + 1),
            spread_by="node",
        )
    )


def relabel(
    df: DataFrame, column: str, components: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Replace the node ids in a column with their component ids. Isolated nodes keep their own id.

    If `spread_by` is given, that column is used to salt the join for skewed nodes.
    """
    mapping = components.selectExpr(f"node AS {column}", "component AS _merged")
    joined = (
        skew_aware_join(df, mapping, column, spread_by, "left")
        if spread_by
        else df.join(mapping, column, "left")
    )
    return joined.selectExpr(
        *(
            f"nvl(_merged, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )


def local_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes 0 to `n_nodes` - 1."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return root


def _solve_partition_components(batches):
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        nodes, (a, b) = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        yield pa.record_batch(
            [nodes, nodes[local_components(len(nodes), a, b)]], ["node", "component"]
        )
