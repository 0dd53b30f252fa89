"""Date and hour columns for plays, and the per-track aggregates used by most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, hour

from playtally.functions.parsing import parse_timestamp_ntz
from playtally.functions.wallclock import calendar_date


def with_hour(plays: DataFrame) -> DataFrame:
    """Add the wall-clock ``hour`` (0 to 23). Malformed timestamp strings fail the job."""
    listen_time = col("listen_time")
    if ("listen_time", "string") in plays.dtypes:
        listen_time = parse_timestamp_ntz(listen_time)
    return plays.withColumn("hour", hour(listen_time))


def with_listen_date(plays: DataFrame) -> DataFrame:
    """Add ``listen_date`` unless it already exists, as it does in a date-partitioned log."""
    if "listen_date" in plays.columns:
        return plays
    return plays.withColumn("listen_date", calendar_date("listen_time"))


def plays_per_track(plays: DataFrame, *by: str) -> DataFrame:
    """Count ``plays``, grouped by the ``by`` columns and track."""
    return plays.groupBy(*by, "track_id").agg(count("*").alias("plays"))


def audience_per_track(plays: DataFrame, *by: str) -> DataFrame:
    """Count ``plays`` as in :func:`plays_per_track`, along with distinct ``listeners``."""
    return plays.groupBy(*by, "track_id").agg(
        count("*").alias("plays"), count_distinct("user_id").alias("listeners")
    )
