"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import os
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tamiz.runtime import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "it's  <|endoftext|> we'll\n\n\n  x,y. 12.5 ,. ",
    "a\u00a0 b\u2003 \nc\u0085 d\u3000  e\u1680  f\u205f  g\x00\x1f  h",
    "İstanbul ÉÉ 日本語のテキスト😀😀" * 30,
    "x" * 30_000,
]

# Column names that operators use internally, plus names that require quoting.
CONFLICTING_COLUMNS = "row _0 key lines draw rate n copy score label ids holder digest size part turns _salt a.b".split()


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate text from random pseudo-words mixed with common stop words."""
    rng = random.Random(seed)
    syllables = "ba ko ri lum te sa né vi do pan qu el".split()

    def generate_word() -> str:
        if rng.random() < 0.4:
            return rng.choices(["the", "of", "and", "to", "a"], [5, 4, 3, 2, 1])[0]
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    words = [generate_word() for _ in range(n_words)]
    return "\n".join(
        " ".join(words[start : start + words_per_line]).capitalize() + "."
        for start in range(0, n_words, words_per_line)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a two-partition DataFrame of (doc_id, text, ...) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, f"doc_id bigint, text string{extra_schema}")
    ).repartition(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, label int")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def run_duckdb(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
