"""Hour-of-day KPIs.

Hour has only 24 distinct values, so large datasets must not be shuffled by hour alone. Plays are
pre-aggregated to counts per (hour, track) and to distinct (hour, listener) pairs. Both partition
evenly across a cluster, and both can be merged incrementally as new plays arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, grouping_id, lit, when

from playtally.functions.aggregates import arg_max
from playtally.functions.decimals import rounded_ratio
from playtally.operators.plays import plays_per_track, with_hour
from playtally.operators.stacking import union_by_name

BY_HOUR = ("hour",)
KPI_COLUMNS = ("unique_listeners", "top_artist_per_hour", "track_diversity_index")


def hourly_kpis(
    plays: DataFrame, tracks: DataFrame, by: Sequence[str] = BY_HOUR
) -> DataFrame:
    """Compute KPIs per hour with plays, or grouped by other ``by`` columns. Expects cleaned inputs.

    * ``unique_listeners``: the number of distinct listeners.
    * ``joined_rows``: the row count of plays left-joined to the catalogue. A play of an unknown
      track counts once and a play of a track with m catalogue rows counts m times.
    * ``top_artist_per_hour``: the most frequent unsplit ``artists`` value in those rows. Ties are
      broken by smallest value. Null if no play matched.
    * ``track_diversity_index``: ``distinct_tracks`` divided by ``joined_rows``.
    """
    plays = with_hour(plays)
    listeners = plays.select(*by, "user_id").distinct()
    return hourly_kpis_from_counts(plays_per_track(plays, *by), listeners, tracks, by)


def format_hourly_table(kpis: DataFrame) -> DataFrame:
    """Format :func:`hourly_kpis` for publishing: four columns in one partition, sorted by hour."""
    return kpis.select("hour", *KPI_COLUMNS).coalesce(1).sortWithinPartitions("hour")


def hourly_kpis_from_counts(
    counts: DataFrame,
    listeners: DataFrame,
    tracks: DataFrame,
    by: Sequence[str] = BY_HOUR,
) -> DataFrame:
    """Compute :func:`hourly_kpis` from hourly play counts per track and distinct listeners."""
    # The grouping sets add a subtotal row per track, with null artists and 0 listings. After the
    # left join, every played track has exactly one null-artists row, even if it is unmatched.
    group_cols = ["track_id", "artists"]
    track_artists = tracks.groupingSets([group_cols, ["track_id"]], *group_cols).agg(
        when(grouping_id() == 0, count("*")).otherwise(0).alias("listings")
    )
    listings = col("listings")
    artist_counts = (
        counts.join(track_artists, "track_id", "left")
        .groupBy(*by, "artists")
        .agg(
            F.sum(col("plays") * coalesce(listings, lit(1))).alias("rows"),
            count_if(listings.isNull() | (listings == 0)).alias("tracks"),
        )
    )
    listener_counts = listeners.groupBy(*by).agg(count("user_id").alias("listeners"))
    return (
        union_by_name([artist_counts, listener_counts])
        .groupBy(*by)
        .agg(
            F.sum("listeners").alias("unique_listeners"),
            arg_max("artists", "rows").alias("top_artist_per_hour"),
            F.sum("tracks").alias("distinct_tracks"),
            F.sum("rows").alias("joined_rows"),
            (F.sum("tracks") / F.sum("rows")).alias("track_diversity_index"),
        )
    )


def format_exact_hourly_table(kpis: DataFrame) -> DataFrame:
    """Select the four published columns, with diversity as an exactly rounded ``decimal(10,6)``."""
    diversity = rounded_ratio(col("distinct_tracks"), col("joined_rows"), 10, 6)
    return kpis.withColumn("track_diversity_index", diversity).select(
        "hour", *KPI_COLUMNS
    )


def exact_hourly_kpis(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute hourly KPIs from cleaned inputs and apply :func:`format_exact_hourly_table`."""
    return format_exact_hourly_table(hourly_kpis(plays, tracks))
