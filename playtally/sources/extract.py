"""Snapshot full tables from an operational source so that downstream steps put no load on it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, lit

from playtally.concurrency import run_concurrently
from playtally.functions.names import quoted_col
from playtally.operators.stacking import stack
from playtally.schemas import TRACK_SCHEMA, USER_SCHEMA, empty_table
from playtally.sinks.files import write_parquet

_log = logging.getLogger(__name__)

_SCHEMAS = {"users": USER_SCHEMA, "tracks": TRACK_SCHEMA}
_KEYS = {"users": "user_id", "tracks": "track_id"}


class TableSource(Protocol):
    """A source of named tables, such as a ``Database`` or a ``ParquetFolder``."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read all rows and columns of ``table``."""


def snapshot_tables(
    spark: SparkSession,
    source: TableSource,
    table_names: Sequence[str],
    staging_dir: str,
    write_fn: Callable[[DataFrame, str], DataFrame] = write_parquet,
) -> dict[str, DataFrame]:
    """Stage each table under ``staging_dir/<name>``, overwriting previous snapshots.

    All tables are resolved first, so a missing table fails before any snapshot is overwritten.
    """
    tables = {name: source.read(spark, name) for name in table_names}
    return run_concurrently(
        spark,
        {
            name: partial(write_fn, df, f"{staging_dir}/{name}")
            for name, df in tables.items()
        },
    )


@dataclass(frozen=True)
class ExtractResult:
    """The extracted tables and the error, if any, that caused a fallback to empty tables."""

    tables: Mapping[str, DataFrame]
    error: Exception | None = None

    def summary(self) -> DataFrame:
        """Return one row per table with a fallback flag and row, distinct key and null counts."""
        return stack(
            {name: self._summarize(name) for name in self.tables}, "table_name"
        )

    def _summarize(self, name: str) -> DataFrame:
        df = self.tables[name]
        return df.agg(
            lit(self.error is not None).alias("fell_back"),
            count("*").alias("n_rows"),
            count_distinct(_KEYS[name]).alias("n_keys"),
            sum(count_if(quoted_col(column).isNull()) for column in df.columns).alias(
                "n_nulls"
            ),
        )


def extract_users_and_tracks(
    spark: SparkSession, source: TableSource, staging_dir: str, fallback: bool = False
) -> ExtractResult:
    """Stage ``users`` and ``tracks`` in a single extract.

    If either cannot be read, the extract fails; with ``fallback`` it logs the error and returns
    both tables empty instead. Rows are copied eagerly so that errors partway through a table are
    also caught.
    """
    try:
        return ExtractResult(
            snapshot_tables(spark, source, list(_SCHEMAS), staging_dir)
        )
    except (PySparkException, Py4JJavaError) as error:
        if not fallback:
            raise
        _log.warning("going on with empty users and tracks after this error: %s", error)
        return ExtractResult(
            {name: empty_table(spark, _SCHEMAS[name]) for name in _SCHEMAS}, error
        )
