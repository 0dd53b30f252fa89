"""Track charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, desc, lag, row_number, when

from playtally.catalogue.lookups import track_genres
from playtally.functions.wallclock import week_start
from playtally.operators.plays import audience_per_track, plays_per_track
from playtally.operators.ranking import top_k_per_group


def top_tracks_per_genre(plays: DataFrame, tracks: DataFrame, k: int = 10) -> DataFrame:
    """Return each genre's top ``k`` tracks by plays, with listeners and share of genre plays."""
    genres = track_genres(tracks)
    chart = top_k_per_group(
        audience_per_track(plays).join(genres, "track_id"),
        by=["track_genre"],
        order=[desc("plays"), "track_id"],
        k=k,
        rank="track_rank",
    )
    genre_totals = (
        plays_per_track(plays)
        .join(genres, "track_id")
        .groupBy("track_genre")
        .agg(F.sum("plays").alias("genre_plays"))
    )
    return chart.join(genre_totals, "track_genre").select(
        "track_genre",
        "track_rank",
        "track_id",
        "plays",
        "listeners",
        (col("plays") / col("genre_plays")).alias("genre_share"),
    )


def weekly_track_chart(plays: DataFrame, k: int = 100) -> DataFrame:
    """Return each week's top ``k`` tracks by listeners, with previous rank and weeks on chart."""
    chart = top_k_per_group(
        audience_per_track(
            plays.withColumn("week_start", week_start("listen_time")), "week_start"
        ),
        by=["week_start"],
        order=[desc("listeners"), desc("plays"), "track_id"],
        k=k,
        rank="chart_rank",
    )
    track_window = Window.partitionBy("track_id").orderBy("week_start")
    charted_last_week = lag("week_start").over(track_window) == date_sub(
        "week_start", 7
    )
    return chart.select(
        "week_start",
        "chart_rank",
        "track_id",
        "listeners",
        "plays",
        when(charted_last_week, lag("chart_rank").over(track_window)).alias(
            "previous_rank"
        ),
        row_number().over(track_window).alias("weeks_on_chart"),
    )
