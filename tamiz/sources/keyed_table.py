"""A Parquet table with atomic upserts."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tamiz.runtime import create_local_dataframe
from tamiz.sources import files

# An existing segment is compacted with newer data unless it is more than this many times as large.
REWRITE_RATIO = 8


@dataclass(frozen=True)
class UpsertTable:
    """A keyed table. `combine` must reduce existing and new rows to one row per key, regardless of row order.

    An upsert writes new segments (Parquet directories), then commits a versioned manifest of the active ones.
    Until then, readers see the previous manifest, whose segments are immutable. Assumes one writer at a time.

    A batch that is small relative to the table doesn't trigger a full rewrite: it stays in its own
    segment and is merged on read until enough data accumulates for compaction. Segment sizes decrease
    geometrically, so there are never more than about a dozen segments.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        return self._combined(list(self._current()["sizes"]))

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Insert new keys and update existing ones. Replaying a committed `batch_id` leaves the table unchanged."""
        # Write even a replayed batch: a streaming query commits its state only after the batch is consumed.
        segments_to_merge = self._write(self.combine(changes))
        manifest = self._current()
        if batch_id is not None and batch_id <= manifest["batch_id"]:
            return
        retained_segments = list(manifest["sizes"].items())
        while retained_segments and retained_segments[-1][1] <= REWRITE_RATIO * sum(
            segments_to_merge.values()
        ):
            segments_to_merge.update([retained_segments.pop()])
        next_manifest = {
            "version": manifest["version"] + 1,
            "batch_id": manifest["batch_id"] if batch_id is None else batch_id,
            "sizes": dict(retained_segments)
            | (
                self._write(self._combined(list(segments_to_merge)))
                if len(segments_to_merge) > 1
                else segments_to_merge
            ),
        }
        files.publish_json(
            self.spark,
            f"{self.path}/versions/{next_manifest['version']:012d}.json",
            next_manifest,
        )

    def _current(self) -> dict:
        """Return the latest manifest, which lists each segment's size in bytes, oldest first."""
        versions = [
            name
            for name in files.list_names(self.spark, f"{self.path}/versions")
            if name.endswith(".json")
        ]
        if not versions:
            return {"version": 0, "batch_id": -1, "sizes": {}}
        return files.read_json(self.spark, f"{self.path}/versions/{versions[-1]}")

    def _write(self, df: DataFrame) -> dict[str, int]:
        segment = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{segment}")
        return {segment: files.total_size(self.spark, f"{self.path}/{segment}")}

    def _combined(self, segments: list[str]) -> DataFrame:
        if not segments:
            return create_local_dataframe(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{segment}" for segment in segments)
        )
        return self.combine(df) if len(segments) > 1 else df
