"""Per-artist metrics. Each play counts towards every artist credited on its track."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from playtally.catalogue.lookups import track_artists
from playtally.functions.aggregates import arg_max
from playtally.operators.joins import lookup_join
from playtally.operators.plays import plays_per_track, with_hour
from playtally.operators.ranking import top_k_per_group
from playtally.operators.skew import KeySkewStats
from playtally.scratch import materialize


def top_artists_per_hour(plays: DataFrame, tracks: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` artists by plays per hour of day, with their share of its plays."""
    counts = plays_per_track(with_hour(plays), "hour")
    artist_plays = (
        counts.join(track_artists(tracks), "track_id")
        .groupBy("hour", "artist")
        .agg(F.sum("plays").alias("plays"))
    )
    ranked = top_k_per_group(
        artist_plays, ["hour"], [desc("plays"), "artist"], k, "artist_rank"
    )
    hourly_totals = counts.groupBy("hour").agg(F.sum("plays").alias("hour_plays"))
    share = col("plays") / col("hour_plays")
    return ranked.join(hourly_totals, "hour").select(
        "hour", "artist_rank", "artist", "plays", share.alias("hour_share")
    )


def artist_kpis(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute plays, unique listeners, tracks, mean duration and top track per played artist."""
    credits = track_artists(tracks)
    durations = tracks.groupBy("track_id").agg(
        F.max("duration_ms").cast("double").alias("length")
    )
    counts = materialize(plays_per_track(plays), "track-plays")
    play_stats = (
        counts.join(durations, "track_id")
        .join(credits, "track_id")
        .groupBy("artist")
        .agg(
            F.sum("plays").alias("plays"),
            count("*").alias("tracks_played"),
            (F.sum(col("plays") * col("length")) / F.sum("plays")).alias(
                "avg_track_duration"
            ),
            arg_max("track_id", "plays").alias("top_track_id"),
        )
    )
    user_tracks = plays.select("user_id", "track_id").distinct()
    listener_counts = (
        lookup_join(
            user_tracks,
            credits,
            "track_id",
            skew_of=KeySkewStats(counts, weight="plays"),
        )
        .groupBy("artist")
        .agg(count_distinct("user_id").alias("unique_listeners"))
    )
    return play_stats.join(listener_counts, "artist").select(
        "artist",
        "plays",
        "unique_listeners",
        "tracks_played",
        "avg_track_duration",
        "top_track_id",
    )
