"""Versioned storage for outputs. Published versions are immutable."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tamiz.sources import files


@dataclass(frozen=True)
class VersionStore:
    """Stages each version in a draft directory before numbering it, so readers never see a partial write."""

    spark: SparkSession
    folder: str

    def draft(self) -> str:
        return f"{self.folder}/content/{uuid.uuid4().hex}"

    def publish(self, draft_dir: str) -> int:
        version = self.latest() + 1
        files.publish_json(
            self.spark,
            f"{self.folder}/numbers/{version}.json",
            {"content": draft_dir.rpartition("/")[2]},
        )
        return version

    def latest(self) -> int:
        """Return the latest version number (1-based), or 0 if nothing has been published."""
        file_names = files.list_names(self.spark, f"{self.folder}/numbers")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in file_names
                if name.endswith(".json")
            ),
            default=0,
        )

    def folder_of(self, version: int | None = None) -> str:
        """Return the content directory of a version, defaulting to the latest."""
        version = self.latest() if version is None else version
        path = f"{self.folder}/numbers/{version}.json"
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"{self.folder} has no version {version}.")
        return f"{self.folder}/content/{files.read_json(self.spark, path)['content']}"
