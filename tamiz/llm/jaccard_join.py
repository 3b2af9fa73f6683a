"""Jaccard similarity self-join on word n-grams, using MinHash locality-sensitive hashing (LSH).

Documents with identical n-gram sets are first deduplicated to one representative. Representatives whose MinHash
signatures match in a band share a bucket, and every pair in a bucket is verified against the full n-gram sets.
Pairs are never shuffled: each bucket is keyed by its smallest doc_id (its leader), and all buckets with the same
leader are verified as one group, in tiles of bounded size. Each pair is assigned to the first band in which it
collides, so it is counted only once.

A large group of near-duplicates would need a quadratic number of tiles. To avoid this, members that are provably
all similar form a clique (see `cliques`), whose link counts follow from its size. Only the remaining members are
compared with the clique.
"""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tamiz.functions import sql
from tamiz.llm.cliques import find_cliques, unpack_ngram_sets
from tamiz.llm.joins import salted_join, anti_join
from tamiz.llm.texts import (
    ROW_KEY_EXPR,
    TEXT_EXPR,
    Words,
    map_texts,
    lengths_to_offsets,
)
from tamiz.operators.components import connected_components, local_components
from tamiz.runtime import materialize_lookup, stage

# Approximate maximum number of documents and n-grams on each side of a tile.
TILE_DOCS = 1024
TILE_NGRAMS = 1_000_000

# Groups with at least this many blocks are large: tiling them would shuffle more data than clique detection does.
LARGE_GROUP_BLOCKS = 4

# Maximum number of entries in the 0/1 matrices that are multiplied to count intersections.
_MATRIX_ENTRIES = 1 << 22


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity self-join that links near-duplicate documents in `texts`.

    `members` maps each document to its representative. `candidates` holds the representatives that share an LSH
    bucket, and `groups` describes how each leader's candidates are partitioned into blocks.

    Texts are tokenized on ASCII whitespace and lowercased, and each n-gram is stored as a 64-bit hash. A text with
    fewer than n words is a single n-gram, so null, empty and blank texts are duplicates of each other. Rows with a
    null id are ignored. Rows with the same id count as one document, using the text with the smallest hash. The
    threshold is inclusive. Empty input produces empty results.
    """

    texts: DataFrame
    members: DataFrame
    candidates: DataFrame
    groups: DataFrame
    threshold: float
    n: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        threshold: float = 0.8,
        n: int = 5,
        recall: float = 0.999,
        max_hashes: int = 160,
    ) -> "JaccardJoin":
        """Build the join for `docs`.

        `recall` is the probability of finding a pair at the threshold. Recall is higher for more similar pairs.
        """
        n_bands, n_rows = choose_bands(threshold, recall, max_hashes)
        rows = (
            docs.selectExpr("bigint(doc_id) AS doc_id", "text")
            .where("doc_id IS NOT NULL")
            .selectExpr(ROW_KEY_EXPR, TEXT_EXPR)
        )
        row_sketches = map_texts(
            rows,
            lambda texts: sketch(texts, n, n_bands, n_rows),
            "digest binary, size bigint, buckets array<bigint>",
        )
        dedup_aggs = sql.columns(
            sketch="min_by(struct(row, digest, size, buckets), row.content)"
        )
        sketches = stage(
            row_sketches.groupBy("row.doc_id")
            .agg(*dedup_aggs)
            .select("doc_id", "sketch.*")
        )
        unique_sets = stage(
            sketches.groupBy("digest").agg(
                *sql.columns(representative="min(doc_id)", copies="count(*)")
            )
        )
        members = stage(
            salted_join(sketches, unique_sets, "digest", "copies", "doc_id").drop(
                "digest"
            )
        )
        candidates = _find_candidates(members.where("doc_id = representative"))
        members = members.select("doc_id", "representative", "copies")
        return cls(rows, members, candidates, _plan_groups(candidates), threshold, n)

    def classes(self) -> DataFrame:
        """Return each `doc_id` with its `class_id`, `n_links` and `representative`.

        `class_id` is the smallest id in the document's connected component. `n_links` counts the other documents
        at or above the threshold, including exact duplicates. Within a clique it also counts the rare links that
        LSH misses, which are therefore absent from `pairs`.
        """
        summaries = stage(self._link_summaries())
        degrees = summaries.groupBy(*sql.columns(node="a")).agg(
            *sql.columns(n_links="sum(n_links)")
        )
        nodes = stage(degrees.join(connected_components(summaries), "node"))
        class_ids = stage(
            nodes.groupBy("component").agg(
                *sql.columns(class_id="min(node)", n_sets="count(*)")
            )
        )
        classified = salted_join(
            nodes, class_ids, "component", "n_sets", "node"
        ).withColumnRenamed("node", "representative")
        representatives = self.members.where("doc_id = representative").drop("doc_id")
        results = representatives.join(classified, "representative", "left").selectExpr(
            "representative",
            "copies",
            "nvl(class_id, representative) AS class_id",
            "nvl(n_links, 0) + copies - 1 AS n_links",
        )
        doc_classes = salted_join(
            self.members.drop("copies"),
            results,
            "representative",
            "copies",
            "doc_id",
            weights=representatives,
        )
        return doc_classes.select("doc_id", "class_id", "n_links", "representative")

    def pairs(self) -> DataFrame:
        """Return all linked pairs of representatives (`a` < `b`) with their `similarity`.

        The output grows quadratically with the size of a near-duplicate group.
        """

        def format_pairs(
            tile: pa.Table, a: np.ndarray, b: np.ndarray, similarity: np.ndarray
        ) -> dict:
            ids = tile["doc_id"].to_numpy()
            return {
                "a": np.minimum(ids[a], ids[b]),
                "b": np.maximum(ids[a], ids[b]),
                "similarity": similarity,
            }

        return self._verify(format_pairs, "a bigint, b bigint, similarity double")

    def _link_summaries(self) -> DataFrame:
        """Return a row per linked document `a` in each tile or clique, with `n_links` and a connected document `b`."""

        def summarize_links(
            tile: pa.Table, a: np.ndarray, b: np.ndarray, _similarity: np.ndarray
        ) -> dict:
            ids = tile["doc_id"].to_numpy()
            copies = tile["copies"].to_numpy()
            n_links = (
                np.bincount(a, copies[b], len(ids))
                + np.bincount(b, copies[a], len(ids))
            ).astype(np.int64)
            has_links = n_links > 0
            return {
                "a": ids[has_links],
                "b": ids[local_components(len(ids), a, b)][has_links],
                "n_links": n_links[has_links],
            }

        schema = "a bigint, b bigint, n_links bigint"
        large_groups = self.groups.where(f"n_blocks >= {LARGE_GROUP_BLOCKS}").select(
            "leader", "n_docs", "n_blocks"
        )
        if large_groups.isEmpty():
            return self._verify(summarize_links, schema)
        cliques = find_cliques(
            self._with_ngrams(_assign_to_largest_group(self.candidates, large_groups)),
            self.threshold,
        )
        with_cliques = stage(
            self.candidates.drop("clique").join(
                cliques.drop("n_links"), "doc_id", "left"
            )
        )
        tile_summaries = replace(
            self, candidates=with_cliques, groups=_plan_groups(with_cliques)
        )._verify(summarize_links, schema)
        return tile_summaries.unionByName(
            cliques.selectExpr("doc_id AS a", "clique AS b", "n_links")
        )

    def _verify(self, build_output: Callable[..., dict], schema: str) -> DataFrame:
        threshold = self.threshold

        def verify_tile(tile: pa.Table) -> pa.Table:
            return pa.table(build_output(tile, *_find_similar_pairs(tile, threshold)))

        return (
            self._tiles()
            .groupBy("leader", "low", "high")
            .applyInArrow(verify_tile, schema)
        )

    def _tiles(self) -> DataFrame:
        """Replicate each candidate and its n-grams to every block pair (`low`, `high`) in which it is compared."""
        assignments = self._with_ngrams(
            _assign_blocks(self.candidates, self.groups)
        ).selectExpr(
            "doc_id",
            "copies",
            "nvl(clique, doc_id) AS clique",
            "bands",
            "leaders",
            "ngrams",
            "inline(seats)",
        )
        block_pairs = assignments.selectExpr(
            "*", "explode(sequence(0, n_others - 1)) AS other"
        )
        tiles = block_pairs.selectExpr(
            "*", "least(block, other) AS low", "greatest(block, other) AS high"
        )
        return tiles.drop("other", "n_others")

    def _with_ngrams(self, representatives: DataFrame) -> DataFrame:
        """Replace the `row` key of the given representatives with their `ngrams`."""
        representatives = stage(representatives)
        n = self.n
        matched_texts = self.texts.join(
            materialize_lookup(representatives.select("row")), "row", "semi"
        ).dropDuplicates(["row"])
        with_text = matched_texts.join(representatives.hint("merge"), "row").drop("row")
        return map_texts(
            with_text, lambda texts: [_pack_ngram_sets(texts, n)], "ngrams binary"
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, n: int = 5
) -> DataFrame:
    """Keep the rows whose id is null or the smallest in its near-duplicate class, preserving all columns."""
    classes = JaccardJoin.of(docs, threshold, n).classes()
    return anti_join(
        docs, "doc_id", classes.where("doc_id != class_id").select("doc_id")
    )


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the number of bands and rows per band that achieve the target recall.

    Uses as many rows per band as `max_hashes` allows, since each extra row reduces false positives.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    for n_rows in range(max_hashes, 0, -1):
        for n_bands in range(1, max_hashes // n_rows + 1):
            if 1 - (1 - threshold**n_rows) ** n_bands >= recall:
                return n_bands, n_rows
    raise ValueError(
        f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {threshold}."
    )


def _ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    hashes, counts = Words.of(texts).folded("").ngrams(n)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_new = np.append(True, hashes[1:] != hashes[:-1])
    is_new[offsets[:-1]] = True
    return np.split(
        hashes[is_new].astype("<u8", copy=False),
        lengths_to_offsets(is_new)[offsets[1:-1]],
    )


def _pack_ngram_sets(texts: pa.Array, n: int) -> pa.Array:
    return pa.array([ngrams.tobytes() for ngrams in _ngram_sets(texts, n)], pa.binary())


def sketch(texts: pa.Array, n: int, n_bands: int, n_rows: int) -> list:
    """Compute the digest and size of each text's n-gram set, and a hash of each band of its MinHash signature."""
    sets = _ngram_sets(texts, n)
    sizes = np.array([len(ngrams) for ngrams in sets])
    hashes = (np.concatenate(sets) >> 32).astype(np.uint32) | 1
    starts = lengths_to_offsets(sizes)[:-1]
    multipliers = (
        np.frombuffer(
            hashlib.shake_128(b"minhash").digest(8 * n_bands * n_rows), "<u8"
        ).reshape(n_bands, -1)
        | 1
    )
    buckets = np.zeros((n_bands, len(sets)), np.uint64)
    permuted = np.empty_like(hashes)
    for bucket, band_multipliers in zip(buckets, multipliers):
        for multiplier in band_multipliers:
            # The hashes are already random, so multiplying by an odd number is as good as a random permutation.
            np.multiply(hashes, np.uint32(multiplier >> 32 | 1), out=permuted)
            bucket += np.minimum.reduceat(permuted, starts) * multiplier
    return [
        pa.array([hashlib.sha256(ngrams).digest()[:16] for ngrams in sets]),
        sizes,
        buckets.T.astype(np.int64),
    ]


def _find_candidates(representatives: DataFrame) -> DataFrame:
    """Return representatives that share a bucket, with the colliding `bands`, their `leaders` and a null `clique`."""
    entries = representatives.selectExpr(
        "doc_id", "posexplode(buckets) AS (band, bucket)"
    )
    buckets = (
        entries.groupBy("bucket")
        .agg(*sql.columns(leader="min(doc_id)", n_docs="count(*)"))
        .where("n_docs > 1")
    )
    collisions = salted_join(
        entries, stage(buckets), "bucket", "n_docs", "doc_id"
    ).groupBy("doc_id")
    collisions = collisions.agg(
        *sql.columns(met="collect_list(struct(band, leader))")
    ).join(representatives, "doc_id")
    candidate_cols = sql.columns(
        bands="met.band", leaders="met.leader", clique="bigint(NULL)"
    )
    return stage(collisions.select("doc_id", "row", "copies", "size", *candidate_cols))


def _explode_memberships(candidates: DataFrame) -> DataFrame:
    return candidates.selectExpr(
        "doc_id", "size", "clique", "explode(array_distinct(leaders)) AS leader"
    )


def _plan_groups(candidates: DataFrame) -> DataFrame:
    """Compute `n_docs` and `n_blocks` for each leader's group.

    The first `n_outer` blocks hold the documents outside the group's largest clique, `main`. Groups that consist
    of a single clique need no verification and are dropped.
    """

    def block_count_expr(n: str, size: str) -> str:
        return f"int(least({n}, greatest(ceil(({n}) / {TILE_DOCS}), ceil(({size}) / {TILE_NGRAMS}))))"

    clique_stats = (
        _explode_memberships(candidates)
        .groupBy("leader", "clique")
        .agg(*sql.columns(n="count(*)", size="sum(size)"))
    )
    largest_clique = "max(struct(n, size, clique)) FILTER (WHERE clique IS NOT NULL)"
    groups = clique_stats.groupBy("leader").agg(
        *sql.columns(n_docs="sum(n)", size="sum(size)", largest=largest_clique)
    )
    inner_docs = "nvl(largest.n, 0)"
    inner_size = "nvl(largest.size, 0)"
    n_outer = block_count_expr(f"n_docs - {inner_docs}", f"size - {inner_size}")
    n_inner = block_count_expr(inner_docs, inner_size)
    layout_cols = sql.columns(
        main="largest.clique", n_outer=n_outer, n_blocks=f"{n_outer} + {n_inner}"
    )
    return stage(groups.select("leader", "n_docs", *layout_cols).where("n_outer > 0"))


def _assign_blocks(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each candidate a `block` in each of its groups, collecting the assignments in `seats`.

    Each assigned block is compared with the first `n_others` blocks of its group.
    """
    block_expr = "IF(clique = main, n_outer + pmod(hash(doc_id), n_blocks - n_outer), pmod(hash(doc_id), n_outer))"
    assignment_expr = f"struct(leader, {block_expr} AS block, IF(clique = main, n_outer, n_blocks) AS n_others)"
    by_doc = salted_join(
        _explode_memberships(candidates), groups, "leader", "n_docs", "doc_id"
    ).groupBy("doc_id")
    return candidates.drop("size").join(
        by_doc.agg(*sql.columns(seats=f"collect_list({assignment_expr})")), "doc_id"
    )


def _assign_to_largest_group(
    candidates: DataFrame, large_groups: DataFrame
) -> DataFrame:
    """Assign each candidate in `large_groups` to its largest group only, so it cannot end up in two cliques."""
    by_doc = salted_join(
        _explode_memberships(candidates), large_groups, "leader", "n_docs", "doc_id"
    ).groupBy("doc_id")
    largest_groups = by_doc.agg(
        *sql.columns(crowd="max(struct(n_docs, leader, n_blocks))")
    )
    return candidates.join(largest_groups, "doc_id").select(
        "doc_id", "row", "copies", "crowd.*"
    )


def _find_similar_pairs(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and similarity of each pair that is assigned to this tile and meets the threshold."""
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    clique = tile["clique"].to_numpy()
    pair_mask = _owns_first_shared_bucket(leader, tile, left, right) & (
        clique[left, None] != clique[right]
    )
    if low == high:
        pair_mask = np.triu(pair_mask, 1)
    left_mask = pair_mask.any(axis=1)
    right_mask = pair_mask.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    pair_mask = pair_mask[left_mask][:, right_mask]
    if not pair_mask.size:
        return left, right, np.empty(0)

    ngrams, offsets = unpack_ngram_sets(tile)
    sets = np.split(ngrams, offsets[1:-1])
    sizes = np.diff(offsets)
    active_rows = np.union1d(left, right)
    intersections = _count_intersections(
        [sets[row] for row in active_rows],
        active_rows.searchsorted(left),
        active_rows.searchsorted(right),
    )
    similarity = intersections / (sizes[left, None] + sizes[right] - intersections)
    a, b = np.nonzero(pair_mask & (similarity >= threshold))
    return left[a], right[b], similarity[a, b]


def _owns_first_shared_bucket(
    leader: int, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the (left, right) row pairs whose first shared bucket belongs to `leader`."""
    bands = tile["bands"].combine_chunks()
    leaders = tile["leaders"].combine_chunks().flatten().to_numpy()
    band_indices = bands.flatten().to_numpy()
    # A document with no collision in a band is the leader of its own bucket.
    leaders_by_band = np.tile(tile["doc_id"].to_numpy(), (band_indices.max() + 1, 1))
    leaders_by_band[band_indices, bands.value_parent_indices().to_numpy()] = leaders
    is_owned, has_collided = np.zeros((2, len(left), len(right)), bool)
    for left_leaders, right_leaders in zip(
        leaders_by_band[:, left, None], leaders_by_band[:, right]
    ):
        collides = left_leaders == right_leaders
        is_owned |= collides & ~has_collided & (left_leaders == leader)
        has_collided |= collides
    return is_owned


def _count_intersections(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each (left, right) pair of sets.

    N-grams that occur in only one set are skipped, so the count is not valid for a set paired with itself.
    """
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    is_duplicate = np.diff(hashes[order]) == 0
    is_shared = np.append(is_duplicate, False) | np.append(False, is_duplicate)
    rows = np.repeat(np.arange(len(sets)), [len(ngrams) for ngrams in sets])[
        order[is_shared]
    ]
    columns = np.cumsum(np.append(True, ~is_duplicate)[is_shared]) - 1

    intersections = np.zeros((len(left), len(right)))
    chunk_size = math.ceil(_MATRIX_ENTRIES / len(sets))
    for start in range(0, columns.max(initial=-1) + 1, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
