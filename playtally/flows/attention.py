"""Detection of skipped plays and rapid repeat plays."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, least, lit

from playtally.functions.wallclock import interval_to_seconds
from playtally.operators.joins import lookup_join
from playtally.operators.sequences import consecutive_play_pairs, same_track_runs
from playtally.operators.skew import KeySkewStats


def track_skip_rates(
    plays: DataFrame, tracks: DataFrame, skip_seconds: float = 30
) -> DataFrame:
    """Compute the skip rate and average completion of each track.

    The log has no stop times, so listening time is inferred from the gap to the listener's next
    play. Plays with no next play in the session are excluded. A play is a skip if the gap is
    shorter than both ``skip_seconds`` and the track's duration.
    """
    durations = (
        tracks.groupBy("track_id")
        .agg((F.max("duration_ms") / 1000).alias("length"))
        .filter("length > 0")
    )
    skew_stats = KeySkewStats(plays, expected=["user_id", "track_id"])
    play_pairs = consecutive_play_pairs(plays, sizes=skew_stats).drop("next_track_id")
    listened_seconds = col("heard")
    duration_seconds = col("length")
    skip_count = count_if(
        (listened_seconds < skip_seconds) & (listened_seconds < duration_seconds)
    )
    return (
        lookup_join(play_pairs, durations, "track_id", skew_of=skew_stats)
        .withColumn("heard", interval_to_seconds(col("next_time") - col("listen_time")))
        .groupBy("track_id")
        .agg(
            count("*").alias("judged_plays"),
            skip_count.alias("skips"),
            (skip_count / count("*")).alias("skip_rate"),
            avg(least(listened_seconds / duration_seconds, lit(1.0))).alias(
                "avg_completion"
            ),
        )
    )


def repeat_play_runs(
    plays: DataFrame, max_gap: timedelta = timedelta(seconds=60), min_plays: int = 20
) -> DataFrame:
    """Find runs in which a user replays the same track too quickly to have listened to it."""
    return same_track_runs(plays, max_gap, min_plays)
