"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tamiz.jobs import all_jobs
from tests.support import physical_plan


@pytest.mark.parametrize("name", ["yes_no_flags", "standard_scale"])
def test_fitted_values_are_applied_without_shuffle_or_python_udfs(
    spark, tiny_dir, name
):
    assert not re.search(
        "Exchange|Python|Arrow", physical_plan(all_jobs()[name](spark, tiny_dir))
    )


@pytest.mark.parametrize("name", ["roc_auc", "roc_curve"])
def test_windows_split_groups_across_partitions(spark, tiny_dir, name):
    plan = physical_plan(all_jobs()[name](spark, tiny_dir))
    windows = re.findall(r"Window \[.*", plan)
    assert windows and all("_slice" in window for window in windows)
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["cardio_proxy_target", "one_hot_encode"])
def test_free_text_is_not_shuffled(spark, tiny_dir, name):
    aggregates = re.findall(
        r"HashAggregate\(.*", physical_plan(all_jobs()[name](spark, tiny_dir))
    )
    assert aggregates and not any("notas" in node for node in aggregates)
