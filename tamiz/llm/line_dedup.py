"""Cross-document line deduplication, with an incremental index that supports inserts and deletes.

Texts are split on "\\n". A line's key is the first 128 bits of its SHA-256, after trimming ASCII whitespace and
lowercasing A-Z. A line that occurs in several documents is kept only in its owner, the one with the smallest id.

The index stores an exact document count per key. Duplicate keys are also stored in cuckoo filters, one per shard,
so most lines can skip the join with the exact counts. Unlike Bloom filters, cuckoo filters support removal, so
deleting a document undoes its insertion: its lines get a new owner or are no longer duplicates.
"""

import hashlib
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tamiz.functions import sql, vectors
from tamiz.llm.cuckoo import CuckooFilter
from tamiz.llm.joins import stashed_name, restore_columns, salted_join, stash_columns
from tamiz.llm.texts import ROW_KEY_EXPR, TEXT_EXPR, byte_strings, slice_batches
from tamiz.runtime import (
    ship_package,
    materialize_lookup,
    create_local_dataframe,
    stage,
)
from tamiz.sources import files

# Lines with fewer code points than this after trimming are never removed.
MIN_CHARS = 10

# Maximum key capacity of a shard's filter, and maximum number of lines probed against it at once.
SHARD_KEYS = 500_000
PROBE_ROWS = 250_000

_TABLE_SCHEMAS = {
    "holders": "key binary, doc_id bigint",
    "counts": "key binary, n_docs bigint, owner bigint",
    "filters": "shard int, filter binary",
}


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of the lines in a corpus.

    `holders` lists the documents that contain each key, `counts` stores each key's document count and owner, and
    `filters` stores the cuckoo filter for each shard.

    An update materializes only the changed rows and returns a new index that overlays them on the existing ones.
    `save` compacts these layers.
    """

    holders: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_chars: int = MIN_CHARS
    n_shards: int = 1
    n_repeated: int = 0
    capacity: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, min_chars: int = MIN_CHARS) -> "LineIndex":
        return cls(
            *(
                create_local_dataframe(spark, [], schema)
                for schema in _TABLE_SCHEMAS.values()
            ),
            min_chars,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        tables = (
            spark.read.schema(schema).parquet(f"{folder}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        )
        return cls(*tables, **files.read_json(spark, f"{folder}/index.json"))

    def save(self, folder: str) -> "LineIndex":
        """Write the index to a new folder and return it reloaded from there."""
        spark = self.counts.sparkSession
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        metadata = {
            name: value
            for name, value in vars(self).items()
            if name not in _TABLE_SCHEMAS
        }
        files.publish_json(spark, f"{folder}/index.json", metadata)
        return self.load(spark, folder)

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Return a new index with `docs` added. Inserts are idempotent; to replace a document, delete it first."""
        return self._with_lines(_extract_line_keys(docs, self.min_chars))

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Return a new index without the given `doc_id` values, as if they had never been inserted."""
        deleted_ids = materialize_lookup(docs.select("doc_id").distinct())
        holders = self.holders.join(deleted_ids, "doc_id", "anti").select(
            "key", "doc_id"
        )
        affected_keys = materialize_lookup(
            self.holders.join(deleted_ids, "doc_id", "semi").select("key").distinct()
        )
        old_counts = self.counts.join(affected_keys, "key", "semi").selectExpr(
            "key", "n_docs AS before"
        )
        changes = old_counts.join(
            _count_docs_per_key(holders.join(affected_keys, "key", "semi")),
            "key",
            "left",
        )
        return self._updated(holders, changes.fillna(0, "n_docs"))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove lines indexed as duplicates owned by another document. See `deduplicate_lines` for the output."""
        return self._without_repeats(docs, _extract_line_keys(docs, self.min_chars))

    def _with_lines(self, lines: DataFrame) -> "LineIndex":
        new_entries = stage(
            lines.select("key", "row.doc_id")
            .distinct()
            .join(self.holders, ["key", "doc_id"], "anti")
        )
        old_counts = self.counts.selectExpr(
            "key", "n_docs AS before", "owner AS first_owner"
        )
        merged_counts = (
            _count_docs_per_key(new_entries)
            .join(old_counts, "key", "left")
            .fillna(0, "before")
        )
        changes = merged_counts.selectExpr(
            "key",
            "before",
            "before + n_docs AS n_docs",
            "least(owner, first_owner) AS owner",
        )
        return self._updated(self.holders.unionByName(new_entries), changes)

    def _updated(self, holders: DataFrame, changes: DataFrame) -> "LineIndex":
        """Merge `changes` into the counts, and update the filters for keys whose duplicate status changed."""
        changes = stage(changes)
        upserts = changes.where("n_docs > 0").drop("before")
        counts = self.counts.join(changes, "key", "anti").unionByName(upserts)
        filter_updates = changes.where("(before > 1) != (n_docs > 1)").selectExpr(
            "key", "n_docs > 1 AS enters"
        )
        n_repeated = (
            self.n_repeated
            + filter_updates.selectExpr(
                "count_if(enters) - count_if(NOT enters)"
            ).first()[0]
        )
        index = replace(self, holders=holders, counts=counts, n_repeated=n_repeated)
        if n_repeated > self.capacity:
            # Cuckoo filters can't be resized, so rebuild them from the exact counts at twice the required capacity.
            n_shards = max(
                holders.sparkSession.sparkContext.defaultParallelism,
                math.ceil(2 * n_repeated / SHARD_KEYS),
            )
            index = replace(
                index,
                filters=self.filters.limit(0),
                n_shards=n_shards,
                capacity=2 * n_repeated,
            )
            filter_updates = counts.where("n_docs > 1").selectExpr(
                "key", "TRUE AS enters"
            )
        return index._with_moves(filter_updates)

    def _with_moves(self, filter_updates: DataFrame) -> "LineIndex":
        ship_package(filter_updates.sparkSession)
        shard_capacity = math.ceil(self.capacity / self.n_shards)

        def update_filter(keys: pa.Table, filter_table: pa.Table) -> pa.Table:
            cuckoo_filter = _read_filter(filter_table, shard_capacity)
            hashes = _filter_hashes(keys)
            is_insert = keys["enters"].to_numpy()
            cuckoo_filter.remove(hashes[~is_insert])
            cuckoo_filter.insert(hashes[is_insert])
            return pa.table(
                {"shard": keys["shard"][:1], "filter": [cuckoo_filter.to_bytes()]}
            )

        filter_updates = filter_updates.selectExpr("*", self._shard())
        affected_filters = self.filters.join(
            filter_updates.select("shard").distinct(), "shard", "semi"
        )
        by_shard = filter_updates.groupBy("shard").cogroup(
            affected_filters.groupBy("shard")
        )
        new_filters = stage(
            by_shard.applyInArrow(update_filter, _TABLE_SCHEMAS["filters"])
        )
        return replace(
            self,
            filters=self.filters.join(new_filters, "shard", "anti").unionByName(
                new_filters
            ),
        )

    def _probe(self, lines: DataFrame) -> DataFrame:
        """Return the lines whose keys may be duplicates. Hot shards are salted across replicas of their filter."""
        ship_package(lines.sparkSession)
        schema = lines.schema
        lines = lines.selectExpr("*", self._shard())
        replica_counts = materialize_lookup(
            lines.groupBy("shard").agg(
                *sql.columns(copies=f"ceil(count(*) / {PROBE_ROWS})")
            )
        )
        salted_lines = (
            lines.join(replica_counts, "shard")
            .selectExpr("*", "pmod(xxhash64(row), copies) AS copy")
            .drop("copies")
        )
        replicated_filters = self.filters.join(replica_counts, "shard").selectExpr(
            "*", "explode(sequence(0, copies - 1)) AS copy"
        )

        def probe_filter(keys: pa.Table, filter_table: pa.Table) -> pa.Table:
            matches = (
                keys.filter(_read_filter(filter_table).contains(_filter_hashes(keys)))
                if len(keys)
                else keys
            )
            return matches.select(schema.names)

        return (
            salted_lines.groupBy("shard", "copy")
            .cogroup(replicated_filters.groupBy("shard", "copy"))
            .applyInArrow(probe_filter, schema)
        )

    def _without_repeats(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        duplicates = salted_join(
            self._probe(lines), self.counts.where("n_docs > 1"), "key", "n_docs", "row"
        )
        lines_to_drop = (
            duplicates.where("row.doc_id != owner")
            .dropDuplicates(["row", "key"])
            .groupBy("row")
        )
        lines_to_drop = lines_to_drop.agg(
            *sql.columns(dropped="flatten(collect_list(line_numbers))")
        )
        rows = stash_columns(docs, ROW_KEY_EXPR).join(
            lines_to_drop.hint("merge"), "row", "left"
        )
        text_col = stashed_name(docs, "text")
        with_lines = rows.selectExpr("*", f"split(nvl({text_col}, ''), '\\n') AS lines")
        deduped_text_expr = "array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i]), '\\n')"
        return restore_columns(
            with_lines,
            docs,
            text=f"IF(dropped IS NULL, {text_col}, {deduped_text_expr})",
            n_lines="bigint(size(lines))",
            n_dropped="bigint(nvl(array_size(dropped), 0))",
        )

    def _shard(self) -> str:
        return f"int(pmod(xxhash64(key), {self.n_shards})) AS shard"


def deduplicate_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove lines owned by another document from `text`, preserving all rows and columns.

    Adds `n_lines` (the original line count) and `n_dropped`, replacing any columns with those names. A null or
    empty text counts as one empty line and is left unchanged; a text whose lines are all removed becomes empty.
    Lines repeated within their owner, or within a single document only, are kept. Rows with the same id count as
    one document. Rows with a null id are not indexed and keep all their lines. Empty input produces empty output.
    """
    lines = _extract_line_keys(docs, min_chars)
    return (
        LineIndex.empty(docs.sparkSession, min_chars)
        ._with_lines(lines)
        ._without_repeats(docs, lines)
    )


def _extract_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one record per `row` and line `key`, with the `line_numbers` where the key occurs."""

    def extract_keys(batches):
        for batch in slice_batches(batches):
            line_lists = pc.split_pattern(batch["text"], "\n")
            lines = pc.ascii_lower(pc.ascii_trim_whitespace(line_lists.flatten()))
            eligible_indices = np.flatnonzero(
                pc.utf8_length(lines).to_numpy() >= min_chars
            )
            row_indices = pc.list_parent_indices(line_lists).to_numpy()[
                eligible_indices
            ]
            keys = [
                hashlib.sha256(line).digest()[:16]
                for line in byte_strings(lines.take(eligible_indices))
            ]
            line_numbers = (
                eligible_indices - line_lists.offsets.to_numpy()[row_indices]
            ).astype(np.int32)
            table = pa.table(
                {
                    "owner": row_indices,
                    "key": pa.array(keys, pa.binary()),
                    "line": line_numbers,
                }
            )
            table = table.group_by(["owner", "key"], use_threads=False).aggregate(
                [("line", "list")]
            )
            columns = {
                "row": batch["row"].take(table["owner"]),
                "key": table["key"],
                "line_numbers": table["line_list"],
            }
            yield from pa.table(columns).to_batches()

    rows = (
        docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        .where("doc_id IS NOT NULL")
        .selectExpr(ROW_KEY_EXPR, TEXT_EXPR)
    )
    schema = "row struct<doc_id: bigint, content: bigint>, key binary, line_numbers array<int>"
    return stage(vectors.map_batches(rows, extract_keys, schema))


def _count_docs_per_key(holders: DataFrame) -> DataFrame:
    return holders.groupBy("key").agg(
        *sql.columns(n_docs="count(*)", owner="min(doc_id)")
    )


def _read_filter(filter_table: pa.Table, capacity: int = 0) -> CuckooFilter:
    return (
        CuckooFilter.from_bytes(filter_table["filter"][0].as_py())
        if len(filter_table)
        else CuckooFilter.with_capacity(capacity)
    )


def _filter_hashes(keys: pa.Table) -> np.ndarray:
    return vectors.to_matrix(keys["key"]).view("<u8")[:, 0]
