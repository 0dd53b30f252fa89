"""Genre tables for dashboards. Each play counts once towards every genre of its track."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_or,
    ceil,
    col,
    count,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    nullif,
    posexplode,
    weekday,
    when,
)

from playtally.catalogue.lookups import track_genre_lists, track_genres
from playtally.operators.joins import lookup_join
from playtally.operators.plays import plays_per_track
from playtally.operators.skew import KeySkewStats, transform_with_skew_handling
from playtally.operators.stacking import union_by_name

_WEEKDAYS = range(1, 8)
_HOURS = range(24)


def genre_play_concentration(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Measure how concentrated each genre's plays are in its top tracks.

    ``effective_tracks`` is the inverse Herfindahl index, and ``tracks_for_half`` is the minimum
    number of tracks that cover half of the plays. Tracks with equal play counts are grouped into
    tiers, which limits the running total to at most sqrt(2 * plays) rows per genre.
    """
    track_plays = col("each")
    tracks_in_tier = col("tracks")
    tier_plays = col("tier_plays")
    tiers = (
        plays_per_track(plays)
        .join(track_genres(tracks), "track_id")
        .groupBy("track_genre", col("plays").alias("each"))
        .agg(count("*").alias("tracks"), F.sum("plays").alias("tier_plays"))
    )
    genre_window = Window.partitionBy("track_genre")
    preceding_plays = (
        F.sum(tier_plays).over(genre_window.orderBy(track_plays.desc())) - tier_plays
    )
    plays_needed = F.sum(tier_plays).over(genre_window) / 2 - preceding_plays
    tracks_needed = least(
        tracks_in_tier, greatest(ceil(plays_needed / track_plays), lit(0))
    )
    total_plays = F.sum(tier_plays)
    return (
        tiers.withColumn("needed", tracks_needed)
        .groupBy("track_genre")
        .agg(
            total_plays.alias("plays"),
            F.sum(tracks_in_tier).alias("tracks_played"),
            (F.sum(tracks_in_tier) / total_plays).alias("track_diversity_index"),
            (F.max(track_plays) / total_plays).alias("top_track_share"),
            (total_plays**2 / F.sum(tracks_in_tier * track_plays**2)).alias(
                "effective_tracks"
            ),
            F.sum("needed").alias("tracks_for_half"),
        )
    )


def genre_hour_cube(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Build a cube of matched plays and exact unique listeners by genre, weekday and hour.

    A null dimension marks a subtotal. A play of a multi-genre track counts once in the all-genre
    rows. Cells are additive across disjoint sets of listeners, so each task computes partial
    counts for its own listeners.
    """
    events = plays.select(
        "seq",
        "user_id",
        "track_id",
        (weekday(col("listen_time").cast("date")) + 1).alias("weekday"),
        F.hour("listen_time").alias("hour"),
    )
    skew_stats = KeySkewStats(plays, expected=["user_id", "track_id"])
    genres = track_genre_lists(tracks)
    matched = lookup_join(
        events, genres, "track_id", skew_of=skew_stats, rows=skew_stats.rows()
    )
    return (
        transform_with_skew_handling(
            matched, "user_id", _aggregate_cube_cells, _aggregate_cube_cells, skew_stats
        )
        .groupBy("track_genre", "weekday", "hour")
        .agg(
            F.sum("plays").alias("plays"), F.sum("listeners").alias("unique_listeners")
        )
    )


def _aggregate_cube_cells(matched: DataFrame) -> DataFrame:
    genres_with_subtotal = array_append("genres", lit(None))
    genre_plays = matched.withColumn("track_genre", explode(genres_with_subtotal))
    return union_by_name(
        [_plays_per_cell(genre_plays), _listeners_per_cell(genre_plays)]
    )


def _plays_per_cell(genre_plays: DataFrame) -> DataFrame:
    return (
        genre_plays.groupBy("track_genre", "weekday", "hour")
        .agg(count("*").alias("plays"))
        .withColumn("weekday", explode(array("weekday", lit(None))))
        .withColumn("hour", explode(array("hour", lit(None))))
    )


def _listeners_per_cell(genre_plays: DataFrame) -> DataFrame:
    """Count distinct listeners per cube cell using one row per listener and genre.

    Each row encodes the listener's activity as seven weekday bitmasks with one bit per hour. A
    plain cube with a distinct count would shuffle each play once per subtotal.
    """
    hour_bit = expr("shiftleft(1, hour)")
    masks = [
        bit_or(when(col("weekday") == day, hour_bit).otherwise(0)) for day in _WEEKDAYS
    ]
    any_day_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    hourly_counts = [F.sum(getbit("hours", lit(hour))) for hour in _HOURS]
    return (
        genre_plays.groupBy("track_genre", "user_id")
        .agg(array(any_day_mask, *masks).alias("week"))
        .select("track_genre", posexplode("week").alias("weekday", "hours"))
        .filter("hours != 0")
        .groupBy("track_genre", _null_if_subtotal("weekday", 0))
        .agg(array(*hourly_counts, count("*")).alias("day"))
        .select("track_genre", "weekday", posexplode("day").alias("hour", "listeners"))
        .filter("listeners > 0")
        .select(
            "track_genre",
            "weekday",
            _null_if_subtotal("hour", len(_HOURS)),
            "listeners",
        )
    )


def _null_if_subtotal(col_name: str, subtotal_index: int) -> Column:
    return nullif(col(col_name), lit(subtotal_index)).alias(col_name)
