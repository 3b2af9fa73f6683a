"""Readers and writers for Parquet and CSV tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tamiz.operators import columns
from tamiz.operators.cleaning import infer_column_types
from tamiz.runtime import stage
from tamiz.sources import files

log = logging.getLogger(__name__)

SPLIT_CSV_SETTING = "spark.tamiz.csv.splittable"

# RFC 4180 in UTF-8 with a header row. Leading and trailing whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Resolve a table's path, preferring `name.parquet` to `name.csv`. Either may be a file or a directory."""
    for path in (f"{folder}/{name}.parquet", f"{folder}/{name}.csv"):
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"No table {name} in {folder}.")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = table_path(spark, folder, name)
    return (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else infer_column_types(read_csv_text(spark, path))
    )


def find_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a table, or return None if it does not exist."""
    try:
        return read_table(spark, folder, name)
    except FileNotFoundError:
        return None


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    log.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with the same header as string columns, staging the result to avoid reparsing.

    Accepts LF and CRLF line endings and preserves quoted line breaks. Fails on records with the wrong number
    of fields or an unescaped or unclosed quote. Each file is read by a single task unless `SPLIT_CSV_SETTING`
    is enabled, which requires that no field contains a line break.
    """
    splittable = spark.conf.get(SPLIT_CSV_SETTING, "false").lower() == "true"
    lines_df = spark.read.text(path, lineSep="\n")
    quote_count_expr = "octet_length(value) - octet_length(replace(value, '\"'))"
    odd_quotes_df = lines_df.selectExpr(
        "_metadata.file_path AS file", f"{quote_count_expr} AS n"
    ).where("n % 2 = 1")
    for malformed in (
        odd_quotes_df
        if splittable
        else odd_quotes_df.groupBy("file").count().where("count % 2 = 1")
    ).take(1):
        raise ValueError(
            f"{malformed.file} has a malformed record: a quote isn't closed."
        )

    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    # Set lineSep explicitly: CRLF auto-detection would also rewrite line breaks inside quoted fields.
    reader = spark.read.options(
        **_CSV_DIALECT, **strict_options, multiLine=not splittable
    )
    df = (reader if splittable else reader.option("lineSep", "\n")).csv(path)
    header = df.columns
    df = df.toDF(*(f"_{position}" for position in range(len(header))))
    if (
        header
        and not splittable
        and (header[-1].endswith("\r") or lines_df.first().value.endswith("\r"))
    ):
        df = columns.transform_columns(
            df, df.columns[-1:], r"nullif(regexp_replace({}, r'\r\z', ''), '')".format
        )
    return (
        stage(df).toDF(*(name.removesuffix("\r") for name in header)) if header else df
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV files at `path`."""
    df.write.options(**_CSV_DIALECT).csv(path, mode="overwrite", lineSep="\n")
    log.info("Wrote %s", path)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_csv` with an explicit schema. Empty strings are read as null."""
    return spark.read.options(**_CSV_DIALECT).csv(
        path, schema, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
