"""Compute a single KPI table directly from the landing files and the raw catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from playtally.functions.parsing import try_parse_timestamp_ntz
from playtally.kpis.genre import genre_kpis, format_genre_table
from playtally.kpis.hourly import hourly_kpis, format_hourly_table
from playtally.operators.cleaning import clean_table, drop_incomplete
from playtally.schemas import REQUIRED_PLAY_COLUMNS
from playtally.sinks.files import write_csv, write_with_quarantine
from playtally.sources.landing import FILE_ORDER, LandingFiles, drop_malformed_records


def genre_kpis_from_files(
    landing_dir: str, tracks: DataFrame, output: str, prefix: str = ""
) -> DataFrame:
    """Write ``output/genre_kpis`` as CSV. Timestamps are unused, so they are not parsed."""
    plays = _read_complete_records(tracks.sparkSession, landing_dir, prefix, output)
    kpis = genre_kpis(plays, clean_table(tracks), play_order=struct(*FILE_ORDER))
    return write_csv(format_genre_table(kpis), f"{output}/genre_kpis")


def hourly_kpis_from_files(
    landing_dir: str, tracks: DataFrame, output: str, prefix: str = ""
) -> DataFrame:
    """Write ``output/hourly_kpis`` as CSV and quarantine records with unparseable timestamps."""
    records = (
        _read_complete_records(tracks.sparkSession, landing_dir, prefix, output)
        .withColumnRenamed("listen_time", "written_time")
        .withColumn("listen_time", try_parse_timestamp_ntz(col("written_time")))
    )
    plays, _ = write_with_quarantine(
        records, col("listen_time").isNull(), f"{output}/records"
    )
    kpis = hourly_kpis(plays, clean_table(tracks))
    return write_csv(format_hourly_table(kpis), f"{output}/hourly_kpis")


def _read_complete_records(
    spark: SparkSession, landing_dir: str, prefix: str, output: str
) -> DataFrame:
    """Read records with all required fields, reporting skipped files in ``output/rejected_files``."""
    landing = LandingFiles.under(spark, landing_dir, prefix, REQUIRED_PLAY_COLUMNS)
    landing.report_rejected_files(f"{output}/rejected_files")
    return drop_incomplete(
        drop_malformed_records(landing.records(REQUIRED_PLAY_COLUMNS))
    )
