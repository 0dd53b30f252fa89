"""Per-listener profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, hour, size

from playtally.audience.taste import summarize_listening
from playtally.functions.aggregates import arg_max
from playtally.functions.wallclock import calendar_date
from playtally.operators.spans import as_spans


def listener_profiles(
    plays: DataFrame, tracks: DataFrame, users: DataFrame
) -> DataFrame:
    """Return plays, active days, track diversity, peak hour, last play and top genre per user."""
    summary = summarize_listening(as_spans(plays), ["user_id"], tracks, skew_of=plays)
    return (
        summary.join(_listener_activity_stats(plays), "user_id")
        .join(users.select("user_id", "username"), "user_id", "left")
        .select(
            "user_id",
            "username",
            "plays",
            "active_days",
            (col("distinct_tracks") / col("plays")).alias("track_diversity_index"),
            "peak_hour",
            "last_play",
            "top_genre",
        )
    )


def _listener_activity_stats(plays: DataFrame) -> DataFrame:
    # Pre-aggregate by date and hour to keep window partitions small, even for heavy listeners.
    hourly_counts = plays.groupBy(
        "user_id",
        calendar_date("listen_time").alias("listen_date"),
        hour("listen_time").alias("hour"),
    ).agg(count("*").alias("plays"))
    same_hour_window = Window.partitionBy("user_id").orderBy("hour").rangeBetween(0, 0)
    return (
        hourly_counts.withColumn("hour_plays", F.sum("plays").over(same_hour_window))
        .groupBy("user_id")
        .agg(
            size(collect_set("listen_date")).cast("bigint").alias("active_days"),
            arg_max("hour", "hour_plays").alias("peak_hour"),
        )
    )
