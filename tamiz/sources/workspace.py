"""Directory layout and writers for job outputs."""

import csv
import io
from collections.abc import Iterable
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from tamiz.runtime import new_folder
from tamiz.sources import files, tables


class Layer(StrEnum):
    """The data layers of a workspace, ordered from least to most refined."""

    RAW = "raw"
    QUARANTINE = "quarantine"
    CLEAN = "clean"
    FEATURES = "features"
    MODEL_INPUT = "model_input"
    MODELS = "models"
    MODEL_OUTPUT = "model_output"
    REPORTING = "reporting"
    PROGRESS = "progress"


class Workspace:
    """A base directory with one subdirectory per layer. Defaults to a new shared directory.

    `written` tracks the outputs written through this instance.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_folder(spark, "run")
        self.written: set[str] = set()

    def path(self, layer: Layer, name: str) -> str:
        return f"{self.folder}/{layer}/{name}"

    def output(self, layer: Layer, name: str) -> str:
        """Register an output in `written` and return its path."""
        self.written.add(f"{layer}/{name}")
        return self.path(layer, name)

    def write(
        self, layer: Layer, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame that reads it back."""
        return tables.write_parquet(
            df, self.output(layer, f"{name}.parquet"), partition_by
        )

    def read(self, layer: Layer, name: str) -> DataFrame:
        return tables.read_table(self.spark, f"{self.folder}/{layer}", name)

    def report_csv(self, name: str, df: DataFrame) -> str:
        """Overwrite a CSV report of any size as a directory of part files, and return its path."""
        path = self.output(Layer.REPORTING, f"{name}.csv")
        tables.write_csv(df, path)
        return path

    def report_rows(
        self, name: str, header: Iterable[str], rows: Iterable[Iterable]
    ) -> None:
        """Overwrite a single-file CSV report with a few driver-side rows, preserving their order."""
        buffer = io.StringIO()
        csv.writer(buffer).writerows([header, *rows])
        files.write_bytes(
            self.spark,
            self.output(Layer.REPORTING, f"{name}.csv"),
            buffer.getvalue().encode(),
        )

    def report_json(
        self,
        name: str,
        content: DataFrame | dict | list,
        layer: Layer = Layer.REPORTING,
    ) -> None:
        """Overwrite a JSON report: a JSON Lines directory for a DataFrame, otherwise a single document."""
        path = self.output(layer, f"{name}.json")
        if isinstance(content, DataFrame):
            content.write.json(path, mode="overwrite", ignoreNullFields=False)
        else:
            files.write_json(self.spark, path, content)

    def most_refined(self, dataset: str, data_dir: str) -> tuple[Layer, DataFrame]:
        """Return a dataset's first available layer and table: features, clean, then raw in `data_dir`."""
        for layer in (Layer.FEATURES, Layer.CLEAN, Layer.RAW):
            folder = data_dir if layer is Layer.RAW else f"{self.folder}/{layer}"
            df = tables.find_table(self.spark, folder, f"{dataset}_{layer}")
            if df is not None:
                return layer, df
        raise FileNotFoundError(
            f"Dataset {dataset} has no feature, clean or raw table."
        )
