"""Chart jobs that read from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.charts import artists, genres, tracks
from playtally.sources.tables import read_plays, read_plays_and_catalogue


def top_tracks_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played tracks in each genre."""
    return tracks.top_tracks_per_genre(*read_plays_and_catalogue(spark, data_dir))


def weekly_track_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 100 tracks by listener count."""
    return tracks.weekly_track_chart(read_plays(spark, data_dir))


def top_artists_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists for each hour of day."""
    return artists.top_artists_per_hour(*read_plays_and_catalogue(spark, data_dir))


def artist_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plays, unique listeners, tracks played and top track for each artist."""
    return artists.artist_kpis(*read_plays_and_catalogue(spark, data_dir))


def genre_hour_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and unique listeners by genre, weekday and hour, with all subtotals."""
    return genres.genre_hour_cube(*read_plays_and_catalogue(spark, data_dir))


def genre_play_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each genre's plays are in its top tracks."""
    return genres.genre_play_concentration(*read_plays_and_catalogue(spark, data_dir))
