"""Find cliques of mutually similar n-gram sets by their distance to a common centre, avoiding pairwise comparisons.

Suppose a set is missing m of the centre's c n-grams and has e extra ones. Two such sets have an intersection of at
least c - m1 - m2 and a union of at most c + e1 + e2. Their Jaccard similarity therefore meets a threshold if
(c - 2m) / (c + 2e) does for both. This holds for any centre; a better one only makes the clique larger.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tamiz.functions import sql
from tamiz.llm.joins import salted_join
from tamiz.llm.texts import flatten_bytes
from tamiz.runtime import ship_package, stage

# A cluster's centre is the n-grams found in a majority of about this many sampled members. Affects performance only.
CENTRE_SAMPLE_SIZE = 16


def find_cliques(members: DataFrame, threshold: float) -> DataFrame:
    """Return each clique member's `doc_id`, the clique's minimum id as `clique`, and its `n_links` within the clique.

    `members` has one row per distinct set: its `doc_id`, its number of `copies`, its `ngrams` as uint64 bytes,
    and the `leader` of its cluster, which has about `n_docs` sets and is partitioned across `n_blocks` tasks.
    """
    ship_package(members.sparkSession)
    members = stage(members.selectExpr("*", "pmod(hash(doc_id), n_blocks) AS block"))
    sample = members.where(f"pmod(xxhash64(doc_id), n_docs) < {CENTRE_SAMPLE_SIZE}")
    centres_df = sample.groupBy("leader").applyInArrow(
        _compute_centre, "leader bigint, n_blocks int, ngrams binary"
    )
    replicated_centres_df = centres_df.selectExpr(
        "leader", "ngrams", "explode(sequence(0, n_blocks - 1)) AS block"
    )

    def filter_near_centre(block: pa.Table, centre: pa.Table) -> pa.Table:
        rows = block.select(["doc_id", "copies", "leader"])
        return (
            rows.filter(_similarity_lower_bound(block, centre) >= threshold)
            if len(block) and len(centre)
            else rows[:0]
        )

    cogrouped = members.groupBy("leader", "block").cogroup(
        replicated_centres_df.groupBy("leader", "block")
    )
    similar_df = stage(
        cogrouped.applyInArrow(
            filter_near_centre, "doc_id bigint, copies bigint, leader bigint"
        )
    )
    totals_df = similar_df.groupBy("leader").agg(
        *sql.columns(clique="min(doc_id)", n_sets="count(*)", n_docs="sum(copies)")
    )
    cliques_df = salted_join(
        similar_df, stage(totals_df.where("n_sets > 1")), "leader", "n_sets", "doc_id"
    )
    return stage(
        cliques_df.selectExpr("doc_id", "clique", "n_docs - copies AS n_links")
    )


def unpack_ngram_sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened `ngrams` of all rows and the offsets that delimit each row."""
    data, offsets = flatten_bytes(table["ngrams"].combine_chunks())
    return data.view("<u8"), offsets // 8


def _compute_centre(sample: pa.Table) -> pa.Table:
    ngrams, doc_freqs = np.unique(unpack_ngram_sets(sample)[0], return_counts=True)
    centre = pa.array([ngrams[2 * doc_freqs > len(sample)].tobytes()], pa.binary())
    return sample.select(["leader", "n_blocks"])[:1].append_column("ngrams", centre)


def _similarity_lower_bound(block: pa.Table, centre: pa.Table) -> np.ndarray:
    """Return a lower bound on each set's Jaccard similarity to any other set equally far from the centre."""
    (ngrams, offsets), (centre_ngrams, _) = unpack_ngram_sets(block), unpack_ngram_sets(
        centre
    )
    n_common = np.add.reduceat(
        np.isin(ngrams, centre_ngrams), offsets[:-1], dtype=np.int64
    )
    n_missing = len(centre_ngrams) - n_common
    n_extra = np.diff(offsets) - n_common
    return (len(centre_ngrams) - 2 * n_missing) / (len(centre_ngrams) + 2 * n_extra)
