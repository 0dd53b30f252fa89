"""Read source tables from a directory that stores each one as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.cleaning import drop_incomplete
from playtally.schemas import LOG_METADATA_COLUMNS


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all rows and columns of a table, as stored."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_numbered_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with its per-file ``row_index``, so a join can distribute exact duplicates."""
    return read_table(spark, data_dir, table_name).select("*", "_metadata.row_index")


def complete_plays(play_log: DataFrame) -> DataFrame:
    """Drop play-log rows with a null in any non-metadata column. Duplicate plays are kept."""
    return drop_incomplete(play_log, ignoring=LOG_METADATA_COLUMNS)


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the play log (``streams``), dropping incomplete rows."""
    return complete_plays(read_table(spark, data_dir, "streams"))


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue (``tracks``), dropping incomplete rows. A track may have multiple rows."""
    return drop_incomplete(read_table(spark, data_dir, "tracks"))


def read_plays_and_catalogue(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the plays and the catalogue, in the argument order that most jobs expect."""
    return read_plays(spark, data_dir), read_catalogue(spark, data_dir)


@dataclass(frozen=True)
class ParquetFolder:
    """A table source backed by a Parquet directory, for jobs that can also read from a database."""

    path: str

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read all rows and columns of ``table_name``."""
        return read_table(spark, self.path, table_name)
