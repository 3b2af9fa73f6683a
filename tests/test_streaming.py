"""Tests that streaming output is independent of micro-batch boundaries, arrival order and restarts."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tamiz.jobs import all_jobs, reference_queries
from tamiz.settings import DEFAULTS
from tamiz.sources import files
from tamiz.streaming import monitoring
from tamiz.streaming.runner import deduplicate_stream
from tests.support import assert_same_rows, to_indexed_pandas, load, run_duckdb

ONE_FILE_AT_A_TIME = replace(DEFAULTS, files_per_batch=1)


def _write_stream_files(
    source_dir: str, table: str, target_dir: Path, *parts: int
) -> str:
    """Randomly split the table into three parts and write the requested ones, simulating late rows and duplicates."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    part_ids = np.random.default_rng(0).integers(3, size=len(rows))
    (target_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    for part in parts:
        pq.write_table(
            rows.filter(part_ids == part),
            target_dir / f"{table}.parquet/{part}.parquet",
        )
    return str(target_dir)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_csv_ingest", "csv_files"),
        ("stream_clean_append", "cardio_raw"),
        ("stream_referral_register", "risk_scores"),
        ("stream_daily_confusion", "risk_scores"),
    ],
)
def test_rows_are_processed_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, name, table
):
    for parts in ([0], [1, 2], []):
        input_dir = _write_stream_files(awkward_dir, table, tmp_path / "in", *parts)
        result = all_jobs()[name](
            spark, input_dir, tmp_path / "out", ONE_FILE_AT_A_TIME
        )
    assert_same_rows(
        result.toArrow(), run_duckdb(reference_queries()[name], awkward_dir)
    )


def test_deduplication_passes_only_key_columns_to_udf(spark, capsys):
    df = spark.range(3000, numPartitions=2).selectExpr(
        f"nullif(id % 3, 0) + {2**62} AS key", "string(id) AS notas"
    )
    deduplicated = deduplicate_stream(df, ["key"])
    deduplicated.explain()
    (udf_plan_node,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if "ArrowEvalPython" in line
    )
    assert "notas" not in udf_plan_node
    assert sorted(row.key or 0 for row in deduplicated.collect()) == [
        0,
        2**62 + 1,
        2**62 + 2,
    ]


@pytest.mark.parametrize("is_published", [False, True])
def test_batch_retry_after_commit_failure_is_idempotent(
    spark, tiny_dir, tmp_path, monkeypatch, is_published
):
    original_publish = files.publish_json

    def fail_on_publish(*args):
        if is_published:
            original_publish(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "publish_json", fail_on_publish)
        monitoring.stream_daily_confusion(spark, tiny_dir, tmp_path)
    result = monitoring.stream_daily_confusion(spark, tiny_dir, tmp_path)
    assert_same_rows(
        result.toArrow(),
        run_duckdb(reference_queries()["stream_daily_confusion"], tiny_dir),
    )


def test_daily_aggregation_uses_utc_regardless_of_session_time_zone(spark, tiny_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    result = monitoring.stream_daily_confusion(session, tiny_dir)
    assert_same_rows(
        result.toArrow(),
        run_duckdb(reference_queries()["stream_daily_confusion"], tiny_dir),
    )


def test_fitted_bounds_do_not_change_when_new_data_arrives(spark, tiny_dir, tmp_path):
    fitted_bounds = []
    for parts in ([0], [1, 2]):
        input_dir = _write_stream_files(tiny_dir, "cardio_raw", tmp_path / "in", *parts)
        result = all_jobs()["stream_fitted_features"](
            spark, input_dir, tmp_path / "out"
        )
        fitted_bounds.append(
            (tmp_path / "out/models/cardio_history/bounds.json").read_text()
        )
    assert (
        fitted_bounds[0] == fitted_bounds[1]
        and result.count()
        == pq.read_metadata(f"{tiny_dir}/cardio_raw.parquet").num_rows
    )


def test_monthly_auc_is_the_same_after_restarts(spark, tiny_dir, tmp_path):
    for parts in ([0], [1, 2], []):
        result = monitoring.stream_monthly_auc(
            spark,
            _write_stream_files(tiny_dir, "risk_scores", tmp_path / "in", *parts),
            tmp_path / "out",
        )
    assert_same_rows(
        result.toArrow(), monitoring.stream_monthly_auc(spark, tiny_dir).toArrow()
    )


def test_restart_scores_each_record_once_with_initial_model(spark, tiny_dir, tmp_path):
    first_run, second_run, third_run = (
        to_indexed_pandas(
            all_jobs()["stream_model_scoring"](
                spark,
                _write_stream_files(tiny_dir, "diabetes_raw", tmp_path / "in", *parts),
                tmp_path / "out",
            )
        )
        for parts in ([0], [1, 2], [])
    )
    assert second_run.index.equals(load(tiny_dir, "diabetes_raw").index)
    assert second_run.loc[first_run.index].equals(first_run) and third_run.equals(
        second_run
    )


def test_monthly_auc_error_is_bounded_by_near_ties(spark, data_dir, tmp_path):
    input_dir = _write_stream_files(data_dir, "risk_scores", tmp_path, 0, 1, 2)
    keys = ["dataset", "model", "score_month"]
    actual = to_indexed_pandas(
        monitoring.stream_monthly_auc(spark, input_dir, settings=ONE_FILE_AT_A_TIME),
        *keys,
    )
    scores = load(data_dir, "risk_scores").query(
        "0 <= probability <= 1 and outcome in (0, 1)"
    )
    monthly_groups = scores.assign(
        score_month=[ts.date().replace(day=1) for ts in scores.scored_at]
    ).groupby(keys)
    assert len(actual) == monthly_groups.ngroups and actual.below_goal.equals(
        actual.auc < 0.8
    )
    for key, group in monthly_groups:
        diffs = np.subtract.outer(
            *(
                group.probability[group.outcome == outcome].to_numpy()
                for outcome in (1, 0)
            )
        )
        assert (actual.n_pos[key], actual.n_neg[key]) == diffs.shape and np.isnan(
            actual.auc[key]
        ) == (diffs.size == 0)
        if diffs.size:
            exact_auc = (np.sign(diffs).mean() + 1) / 2
            near_tie_rate = ((diffs != 0) & (np.abs(diffs) <= 0.001)).mean()
            assert abs(actual.auc[key] - exact_auc) <= near_tie_rate / 2 + 1e-12
