"""Tests that staged tables are cleaned up only by the scope that created them."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tamiz.runtime import (
    map_concurrently,
    scratch_space,
    shared_folder,
    stage,
    stage_result,
)


def _list_staged_paths(spark) -> set[Path]:
    return set(Path(shared_folder(spark)).glob("*/stage-*"))


def test_stage_result_keeps_result_and_deletes_intermediate_tables(spark):
    source = stage(spark.range(5))
    paths_before = _list_staged_paths(spark)

    def union_staged_copies():
        first, second = map_concurrently(spark, stage, [source, source])
        return first.union(second)

    result = stage_result(spark, union_staged_copies)
    assert len(_list_staged_paths(spark) - paths_before) == 1 and (
        result.count(),
        source.count(),
    ) == (10, 5)


def test_scratch_space_cleans_up_on_failure_without_affecting_other_threads(spark):
    paths_before = _list_staged_paths(spark)
    with pytest.raises(InterruptedError), scratch_space(spark), ThreadPoolExecutor(
        1
    ) as pool:
        stage(spark.range(5))
        other_thread_df = pool.submit(stage, spark.range(3)).result()
        raise InterruptedError
    assert (
        len(_list_staged_paths(spark) - paths_before) == 1
        and other_thread_df.count() == 3
    )
