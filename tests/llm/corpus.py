"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import sample_dir, make_table

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    "row",
    "key",
    "size",
    "words",
    "count",
    "group",
    "salt",
    "_salt",
    "odd.name",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 7)))
        for _ in range(count)
    ]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, each with an optional language and source."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return make_table(
        spark, "doc_id long, text string, lang string, source string", padded_rows
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))


def preserves_clashing_columns(df: DataFrame) -> bool:
    return all(row[name] == "mine" for row in df.collect() for name in CLASHING_NAMES)


def sample_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{table_name}.parquet").to_pylist()
