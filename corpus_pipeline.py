"""Corpus pipeline: quality filtering, line and near-duplicate deduplication, source mixing and tokenization.

Every stage takes a SparkSession, the previous stage's output documents, and the source table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.llm import queries
from tamiz.llm.jaccard_join import drop_near_duplicates
from tamiz.llm.line_dedup import deduplicate_lines
from tamiz.llm.mixing import mix_sources
from tamiz.llm.quality_ranker import drop_low_quality
from tamiz.runtime import stage_result
from tamiz.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents. Null text is ranked as empty; all rows are kept if there are no labels."""
    labels = queries.training_labels(
        spark, sf_dir, "quality", queries.HELD_OUT_FOR_QUALITY
    )
    return drop_low_quality(docs.select(COLUMNS), labels)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicate line only in its first document and recompute `n_chars`. Emptied documents are kept."""
    return (
        deduplicate_lines(docs.select(COLUMNS))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs.select(COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch with rebalanced sources. Repeated rows keep their id; null counts as one source."""
    return mix_sources(docs.select(COLUMNS)).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute token ids and round-trip digests for every row, including duplicates. Null text has no token ids."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_near_duplicates", remove_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output as Parquet to the shared directory.

    Once a stage's output is written, its intermediate tables and the previous output are deleted. Columns outside
    the `documents` schema are dropped, and an empty table stays empty through all stages.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage_fn) = stages
        return stage_result(
            spark, lambda: stage_fn(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
