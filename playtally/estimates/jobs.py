"""Jobs that compute approximate metrics from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.estimates import audiences, shares
from playtally.scratch import scratch_dir
from playtally.sinks.files import write_parquet
from playtally.sources.tables import read_plays_and_catalogue


def approx_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique listeners and track diversity per hour of day."""
    return audiences.approx_hourly_kpis(*read_plays_and_catalogue(spark, data_dir))


def approx_genre_reach_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily audience sketches per genre, then roll them up to reach per period."""
    daily_audiences = audiences.daily_genre_audiences(
        *read_plays_and_catalogue(spark, data_dir)
    )
    stored = write_parquet(
        daily_audiences, output or scratch_dir(spark, "daily_genre_audiences")
    )
    return audiences.reach_rollup(stored)


def approx_genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many listeners each pair of genres shares."""
    return audiences.genre_audience_overlap(*read_plays_and_catalogue(spark, data_dir))


def approx_genre_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute play-weighted track duration percentiles per genre."""
    return shares.genre_duration_quantiles(*read_plays_and_catalogue(spark, data_dir))


def approx_hourly_heavy_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the artists that account for at least 1% of the joined rows in an hour of day."""
    return shares.hourly_heavy_artists(*read_plays_and_catalogue(spark, data_dir))
