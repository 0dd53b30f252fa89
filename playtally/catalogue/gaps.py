"""Catalogue data-quality issues that drop plays or distort their metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, get, lit, when

from playtally.operators.cleaning import is_complete
from playtally.operators.joins import lookup_join
from playtally.operators.plays import plays_per_track
from playtally.operators.stacking import union_by_name
from playtally.schemas import PLAY_KEY

# A track may be listed under several genres, but its rows should agree on these columns.
_SINGLE_VALUED_COLUMNS = ("title", "artists", "duration_ms", "popularity")

# Possible statuses of a track id, from highest to lowest precedence.
_CATALOGUE_STATUSES = ("listed", "incomplete", "withdrawn", "legacy_only")


def catalogue_conflicts(tracks: DataFrame, plays: DataFrame) -> DataFrame:
    """Report conflicting raw catalogue values per track and attribute, with the plays affected."""
    string_cols = [col(name).cast("string") for name in _SINGLE_VALUED_COLUMNS]
    conflicts = (
        tracks.select("track_id", *string_cols)
        .unpivot("track_id", list(_SINGLE_VALUED_COLUMNS), "attribute", "value")
        .filter("track_id IS NOT NULL AND value IS NOT NULL")
        .distinct()
        .groupBy("track_id", "attribute")
        .agg(
            count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter("n_values > 1")
    )
    return conflicts.join(plays_per_track(plays), "track_id", "left").fillna(
        {"plays": 0}
    )


def unmatched_track_plays(
    plays: DataFrame, tracks: DataFrame, snapshots: DataFrame, legacy: DataFrame
) -> DataFrame:
    """Report played tracks that lack a complete catalogue row, with the ``reason`` and play count.

    Track ids are classified first so that the distinct listener count only runs on plays of
    unmatched tracks.
    """
    listed, incomplete, withdrawn, legacy_only = (
        lit(rank) for rank in range(len(_CATALOGUE_STATUSES))
    )
    status_sources = (
        (tracks, when(is_complete(tracks), listed).otherwise(incomplete)),
        (snapshots, withdrawn),
        (legacy, legacy_only),
    )
    track_statuses = (
        union_by_name(
            table.select(col("track_id").cast("string"), status.alias("standing"))
            for table, status in status_sources
        )
        .groupBy("track_id")
        .agg(F.min("standing").alias("standing"))
    )
    reason = coalesce(get(lit(list(_CATALOGUE_STATUSES)), "standing"), lit("unknown"))
    return (
        lookup_join(plays.select(*PLAY_KEY, "seq"), track_statuses, "track_id", "left")
        .filter(~col("standing").eqNullSafe(listed))
        .groupBy("track_id", reason.alias("reason"))
        .agg(
            count("*").alias("plays"),
            count_distinct("user_id").alias("listeners"),
            F.min("listen_time").alias("first_play"),
            F.max("listen_time").alias("last_play"),
        )
    )
