"""Helpers for building small test corpora from synthetic words."""

from __future__ import annotations

import string
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "x",
    "\x00",
    "é" * 500,
    "日本語 " * 200,
    "🙂 a b\r\nc",
    "a" * 70_000,
]
# Column names that the transformations also use internally for intermediate results.
CLASHING_COLUMNS = (
    "key",
    "record",
    "row",
    "runs",
    "found",
    "bytes",
    "spans",
    "copy",
    "node",
    "origin",
    "topic",
    "count",
)


def words(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def prose(seed: int, count: int = 100) -> str:
    return " ".join(words(seed, count))


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    rows = list(zip(ids or range(len(texts)), texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def keeps_clashing_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0] or 0))


def load_sample_rows(data_root: Path, table_name: str) -> list[dict]:
    """Load the rows of a sample table, sorted by its first column."""
    table = pq.read_table(data_root / "sf0.01" / f"{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()
