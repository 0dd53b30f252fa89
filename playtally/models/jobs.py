"""Job entry points that run the models on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.models import (
    churn,
    forecast,
    genres,
    popularity,
    recommendations,
    segments,
)
from playtally.sources.tables import read_plays, read_plays_and_catalogue, read_table


def track_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed tracks to each listener and evaluate on the latest week."""
    return recommendations.track_recommendations(
        *read_plays_and_catalogue(spark, data_dir)
    )


def listener_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into eight segments by genre distribution."""
    return segments.listener_taste_segments(*read_plays_and_catalogue(spark, data_dir))


def listener_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict listener churn over a two-week horizon and evaluate on the latest two weeks."""
    users = read_table(spark, data_dir, "users")
    return churn.listener_churn_scores(read_plays(spark, data_dir), users)


def impute_track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each track's popularity from its plays."""
    tracks = read_table(spark, data_dir, "tracks")
    return popularity.impute_track_popularity(tracks, read_plays(spark, data_dir))


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's genre from its artists and listeners."""
    tracks = read_table(spark, data_dir, "tracks")
    return genres.predict_missing_genres(tracks, read_plays(spark, data_dir))


def forecast_hourly_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly unique listeners for one week and evaluate on the latest week."""
    return forecast.forecast_hourly_listeners(read_plays(spark, data_dir))
