"""Audience jobs that read from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.audience import activity, profiles, sessions
from playtally.sources.tables import (
    read_catalogue,
    read_plays,
    read_plays_and_catalogue,
    read_table,
)


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per listener: play count, diversity, top genre and peak hour."""
    return profiles.listener_profiles(
        read_plays(spark, data_dir),
        read_catalogue(spark, data_dir),
        read_table(spark, data_dir, "users"),
    )


def rolling_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day unique listeners for each date."""
    return activity.rolling_active_listeners(read_plays(spark, data_dir))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-by-week retention for each weekly sign-up cohort."""
    users = read_table(spark, data_dir, "users")
    return activity.signup_cohort_retention(read_plays(spark, data_dir), users)


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays and report each session's size and top genre."""
    return sessions.listening_sessions(*read_plays_and_catalogue(spark, data_dir))
