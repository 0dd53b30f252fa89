"""Jobs that analyse play sequences from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.flows import attention, transitions
from playtally.sources.tables import read_plays, read_plays_and_catalogue


def next_track_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five next tracks for each track, ranked by distinct listeners."""
    return transitions.next_track_suggestions(read_plays(spark, data_dir))


def track_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's PageRank on the track transition graph."""
    return transitions.track_flow_rank(read_plays(spark, data_dir))


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skip rate and average completion of each track."""
    return attention.track_skip_rates(*read_plays_and_catalogue(spark, data_dir))


def repeat_play_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a user replays one track in quick succession, inflating its KPIs."""
    return attention.repeat_play_runs(read_plays(spark, data_dir))
