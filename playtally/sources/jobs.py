"""Staging jobs for a directory of source tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playtally.concurrency import run_concurrently
from playtally.operators.cleaning import clean_table, nullify_missing_tokens
from playtally.operators.stacking import stack
from playtally.scratch import scratch_dir, temporary_dir
from playtally.sinks.files import write_csv, write_parquet
from playtally.sources.csv_tables import compare_types, read_csv
from playtally.sources.extract import TableSource, snapshot_tables
from playtally.sources.tables import ParquetFolder, read_table


def snapshot_database_tables(
    spark: SparkSession, source: str | TableSource, output: str | None = None
) -> DataFrame:
    """Stage users and tracks as CSV with a header and return them as downstream steps read them.

    ``source`` is a directory of tables or a ``Database``.
    """
    table_source = ParquetFolder(source) if isinstance(source, str) else source
    output = output or scratch_dir(spark, "snapshot")
    staged = snapshot_tables(
        spark, table_source, ("users", "tracks"), output, write_csv
    )
    return stack(
        {name: nullify_missing_tokens(df) for name, df in staged.items()}, "table_name"
    )


def staged_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type inferred for each database column after a round trip through CSV."""
    temp_dir = temporary_dir(spark, "staged-types")

    def check_round_trip(name: str) -> DataFrame:
        source_df = read_table(spark, data_dir, name)
        write_csv(source_df, f"{temp_dir}/{name}")
        return compare_types(
            source_df, read_csv(spark, f"{temp_dir}/{name}", infer_types=True)
        )

    tasks = {
        name: partial(check_round_trip, name)
        for name in ("users", "tracks", "legacy_tracks")
    }
    return stack(run_concurrently(spark, tasks), "table_name")


def clean_source_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write users, tracks and streams with column names normalised and incomplete rows dropped."""
    output = output or scratch_dir(spark, "cleaned")
    cleaned = {
        name: clean_table(read_table(spark, data_dir, name))
        for name in ("users", "tracks", "streams")
    }
    tasks = {
        name: partial(write_parquet, cleaned[name], f"{output}/{name}")
        for name in cleaned
    }
    return stack(run_concurrently(spark, tasks), "table_name")
