"""Reconcile delivered rows with the published KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_first,
    greatest,
    lit,
    rank,
    when,
)

from playtally.functions.wallclock import calendar_date
from playtally.kpis.genre import (
    aggregate_track_genres,
    joined_row_count,
    track_listen_contribution,
    squared_listen_count,
)
from playtally.operators.cleaning import is_complete
from playtally.operators.joins import lookup_join
from playtally.operators.plays import plays_per_track
from playtally.schemas import LOG_METADATA_COLUMNS, PLAY_KEY
from playtally.scratch import materialize


def reconcile_play_counts(play_log: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count play log rows by delivery date and outcome. Expects the raw log and catalogue.

    A row is ``incomplete``, ``matched``, ``track_dropped`` (cleaning removed its track) or
    ``track_unknown`` (its track is not in the catalogue). ``genre_rows`` and ``hourly_rows`` count
    the joined rows that feed each KPI table.
    """
    catalogue = tracks.groupBy("track_id").agg(
        count_if(is_complete(tracks)).alias("listings")
    )
    counts = play_log.groupBy(
        calendar_date("delivered_at").alias("delivery_date"),
        when(is_complete(play_log, LOG_METADATA_COLUMNS), col("track_id")).alias(
            "track_id"
        ),
    ).agg(count("*").alias("rows"))

    is_complete_play = col("track_id").isNotNull()
    listings = col("listings")

    def count_rows_where(condition: Column, weight: Column | int = 1) -> Column:
        return F.sum(when(condition, col("rows") * weight).otherwise(0))

    return (
        counts.join(catalogue, "track_id", "left")
        .groupBy("delivery_date")
        .agg(
            F.sum("rows").alias("delivered"),
            count_rows_where(~is_complete_play).alias("incomplete"),
            count_rows_where(listings > 0).alias("matched"),
            count_rows_where(listings == 0).alias("track_dropped"),
            count_rows_where(is_complete_play & listings.isNull()).alias(
                "track_unknown"
            ),
            count_rows_where(listings > 0, listings).alias("genre_rows"),
            count_rows_where(is_complete_play, greatest(listings, lit(1))).alias(
                "hourly_rows"
            ),
        )
    )


def genre_kpi_contributions(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Break down each genre's listen count and popularity index by played track.

    A genre's rows sum to its published KPIs, so a spike can be traced to individual tracks.
    """
    track_genre_plays = materialize(
        plays_per_track(plays).join(aggregate_track_genres(tracks), "track_id"), "parts"
    )
    contribution = track_listen_contribution()
    genre_totals = track_genre_plays.groupBy("track_genre").agg(
        F.sum(contribution).alias("total")
    )
    return lookup_join(track_genre_plays, genre_totals, "track_genre").select(
        "track_genre",
        "track_id",
        "plays",
        col("best_score").alias("engagement_score"),
        contribution.try_cast("bigint").alias("listen_count"),
        (contribution.cast("double") / col("total")).alias("listen_count_share"),
        (col("plays") * col("score")).alias("popularity_index"),
    )


def listen_count_inflation(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compare each genre's published listen count with its distinct plays, and rank by each."""
    counts = (
        plays.groupBy(*PLAY_KEY)
        .count()
        .groupBy("track_id")
        .agg(F.sum("count").alias("plays"), count("*").alias("distinct_plays"))
    )
    genre_counts = (
        counts.join(aggregate_track_genres(tracks), "track_id")
        .groupBy("track_genre")
        .agg(
            squared_listen_count().alias("listen_count"),
            joined_row_count().alias("joined_rows"),
            F.sum("plays").alias("plays"),
            F.sum("distinct_plays").alias("distinct_plays"),
        )
    )

    def rank_by(metric_col: str) -> Column:
        # The unpartitioned window has only one row per genre. Null means overflow and ranks first.
        return rank().over(Window.orderBy(desc_nulls_first(metric_col)))

    return genre_counts.withColumns(
        {
            "inflation": col("listen_count") / col("distinct_plays"),
            "published_rank": rank_by("listen_count"),
            "true_rank": rank_by("distinct_plays"),
        }
    )
