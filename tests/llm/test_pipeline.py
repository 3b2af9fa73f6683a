"""Tests for each stage of the corpus pipeline."""

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq

import corpus_pipeline
from tamiz.runtime import shared_folder, create_local_dataframe, stage
from tests.llm.support import EDGE_CASE_TEXTS, library_ids, with_conflicting_columns


def test_each_stage_applies_its_transformation(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    quality = pd.read_parquet(f"{data_dir}/labels.parquet").set_index("doc_id").quality
    original = (
        docs_df.where(
            f"doc_id IN {tuple(quality.index[quality == 1].tolist())} AND n_chars > 3000"
        )
        .orderBy("doc_id")
        .first()
    )
    # A duplicate with different line breaks, which only the shingle-based Jaccard join can detect.
    rewrapped = (
        original.text.replace("\n", " ").replace(". ", ".\n", 3).replace(" ", "  ", 1)
    )
    extra_rows = [(5000, rewrapped, "en", "src0", len(rewrapped)), tuple(original)]
    extra_rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 6000)
    ]
    results = []
    current_df = with_conflicting_columns(
        docs_df.union(create_local_dataframe(spark, extra_rows, docs_df.schema))
    )
    for _, transform in corpus_pipeline.STAGES:
        current_df = stage(transform(spark, current_df, data_dir))
        results.append(current_df.toPandas())
    filtered, line_deduped, doc_deduped, mixed, encoded = results
    assert all(list(result.columns) == docs_df.columns for result in results[:-1])

    passed_filter = quality.index.isin(filtered.doc_id)
    assert (
        passed_filter[quality == 1].mean() >= 0.99
        and passed_filter[quality == 0].mean() <= 0.02
    )
    assert (
        sorted(line_deduped.doc_id) == sorted(filtered.doc_id)
        and line_deduped.n_chars.sum() < 0.97 * filtered.n_chars.sum()
    )
    assert (line_deduped.n_chars == line_deduped.text.str.len())[
        line_deduped.text.notna()
    ].all()
    assert 5000 in set(line_deduped.doc_id) - set(
        doc_deduped.doc_id
    ) and original.doc_id in set(doc_deduped.doc_id)
    assert doc_deduped.drop_duplicates().text.is_unique
    assert set(mixed.doc_id) < set(doc_deduped.doc_id) and not mixed.doc_id.is_unique
    assert sorted(zip(encoded.doc_id, map(list, encoded.ids))) == sorted(
        zip(mixed.doc_id, map(library_ids, mixed.text))
    )


def test_handles_empty_corpus_and_cleans_up_intermediate_outputs(
    spark, tiny_dir, tmp_path
):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{tiny_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    existing_stage_dirs = set(Path(shared_folder(spark)).glob("*/stage-*"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert (
        len(set(Path(shared_folder(spark)).glob("*/stage-*")) - existing_stage_dirs)
        == 1
    )
