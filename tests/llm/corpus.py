"""Small test corpora and pure-Python reference word tokenizers."""

from __future__ import annotations

import re
import string
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import HealthCheck, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoalcast.sources.tables import create_small_dataframe

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic edge cases: null and blank text, unusual whitespace, non-Latin scripts, very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  two\vthree\f",
    "no\u00a0break\u2003here\x1cor\x00there",
    "ÉCOLE École école ΟΔΟΣ İstanbul 你好 🙂",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "x" * 50_000,
    " ".join(f"w{n * n % 40_009}" for n in range(200_000)),
]

relaxed_settings = settings(
    deadline=None, database=None, suppress_health_check=list(HealthCheck)
)

short_texts = st.lists(st.text("aAbé#1. \n\t\u00a0", max_size=40), max_size=6)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def frame(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_small_dataframe(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return frame(spark, list(enumerate(texts)), "doc_id long, text string")


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
