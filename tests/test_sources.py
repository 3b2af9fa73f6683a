"""Tests for CSV ingestion, table upserts and the shared staging directory."""

import csv
from types import SimpleNamespace

import pandas as pd
import pytest

from tamiz import runtime
from tamiz.functions import sql
from tamiz.plans.ingest import csv_ingest_job
from tamiz.sources import files, tables
from tamiz.sources.keyed_table import UpsertTable
from tests.support import write_modified_tables, with_values


def test_csv_schema_is_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "visits.csv").write_text(
        'visit_id,Peso kg,fuma,nota\n1,"70,5",true, a \n2,NA,FALSE,3\n3,80,,null\n'
    )
    visits = tables.read_table(spark, str(tmp_path), "visits")
    assert [dtype for _, dtype in visits.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    assert visits.collect() == [
        (1, 70.5, True, " a "),
        (2, None, False, "3"),
        (3, 80.0, None, None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_NOTNULL])
def test_quoted_line_breaks_are_preserved(spark, tmp_path, line_end, quoting):
    notes = ["a\nb", "a\r\nb", "a\rb", '"a", \\"b', "a\r\n", "\n\n#a", " a ", None]
    rows = [(note, str(i), note) for i, note in enumerate(notes)]
    with open(tmp_path / "notes.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator="\r\n", quoting=quoting).writerows(
            [("a.a", "n", "z"), *rows]
        )
    if line_end == "\n":
        parts = (tmp_path / "notes.csv").read_bytes().split(b'"')
        parts[::2] = [unquoted.replace(b"\r\n", b"\n") for unquoted in parts[::2]]
        (tmp_path / "notes.csv").write_bytes(b'"'.join(parts))
    table = tables.read_csv_text(spark, f"{tmp_path}/notes.csv")
    assert table.columns == ["a.a", "n", "z"] and table.collect() == rows


# Synthetic malformed records.
@pytest.mark.parametrize("record", ["1", "1,2,3", '1,"open', '1,"a"b"c"'])
def test_malformed_record_raises(spark, tmp_path, record):
    (tmp_path / "visits.csv").write_text(f"a,b\n0,0\n{record}\n9,9\n")
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ_FILE"):
        tables.read_table(spark, str(tmp_path), "visits")


def test_splittable_csv_rejects_multiline_records(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(tables.SPLIT_CSV_SETTING, "true")
    (tmp_path / "plain.csv").write_bytes(b'a,b\r\n1,"x,y"\r\n2,z\r\n')
    (tmp_path / "broken.csv").write_bytes(b'a,b\n1,"x\ny,z"\n')
    assert tables.read_table(session, str(tmp_path), "plain").collect() == [
        (1, "x,y"),
        (2, "z"),
    ]
    with pytest.raises(ValueError, match="malformed"):
        tables.read_table(session, str(tmp_path), "broken")


def test_rejected_lines_are_quarantined_with_line_number_and_reason(
    spark, tiny_dir, tmp_path
):
    # Synthetic malformed uploads.
    csv_texts = ['Edad,imc\n\n1,2,3\n"4\n"5,5"', '"Edad\n1']

    def make_malformed_uploads(table):
        return with_values(
            with_values(table[:2], "file_id", [1, 2]), "csv_text", csv_texts
        )

    accepted = csv_ingest_job(
        spark,
        write_modified_tables(
            tiny_dir, tmp_path / "in", csv_files=make_malformed_uploads
        ),
        tmp_path,
    )
    assert accepted.select("file_id", "line_no", "edad", "imc").collect() == [
        (1, 5, 5.5, None)
    ]
    rejected = tables.read_table(spark, f"{tmp_path}/quarantine", "extracts").select(
        "file_id", "line_no", "reason"
    )
    assert sorted(rejected.collect()) == [
        (1, 3, "too_many_fields"),
        (1, 4, "malformed"),
        (2, 1, "bad_header"),
        (2, 2, "bad_header"),
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    assert tables.find_table(spark, str(tmp_path), "absent") is None
    with pytest.raises(FileNotFoundError, match="absent"):
        tables.read_table(spark, str(tmp_path), "absent")


@pytest.fixture
def totals(spark, tmp_path) -> UpsertTable:
    schema = spark.range(0).selectExpr("id", "id AS n").schema
    return UpsertTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("id").agg(*sql.columns(n="sum(n)")),
    )


def test_small_upserts_do_not_rewrite_large_table(spark, totals):
    totals.upsert(spark.range(100_000).selectExpr("id", "1L AS n"))
    initial_size = files.total_size(spark, totals.path)
    for batch_id in (0, 1, 1, 2):
        totals.upsert(spark.range(-1, 1).selectExpr("id", "10L AS n"), batch_id)
    assert files.total_size(spark, totals.path) < 1.1 * initial_size
    assert (
        totals.read().orderBy("id").take(3) == [(-1, 30), (0, 31), (1, 1)]
        and totals.read().count() == 100_001
    )


def test_failed_upsert_leaves_table_unchanged(spark, totals):
    assert totals.read().isEmpty()
    totals.upsert(spark.range(1).selectExpr("id", "1L AS n"))
    with pytest.raises(Exception, match="halfway"):
        totals.upsert(
            spark.range(9).selectExpr(
                "id", "IF(id < 5, 1L, raise_error('halfway')) AS n"
            )
        )
    assert totals.read().collect() == [(0, 1)]


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    files.publish_json(spark, f"{tmp_path}/version.json", [1])
    with pytest.raises(FileExistsError):
        files.publish_json(spark, f"{tmp_path}/version.json", [2])
    assert files.read_json(spark, f"{tmp_path}/version.json") == [1]


def test_staged_tables_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(runtime.CHECKPOINT_SETTING, str(tmp_path))
    assert all(
        str(tmp_path) in path for path in runtime.stage(session.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=runtime.CHECKPOINT_SETTING):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
