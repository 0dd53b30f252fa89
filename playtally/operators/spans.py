"""Build listening spans (``first_play`` to ``last_play``) and sessionize them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playtally.functions.wallclock import window_start
from playtally.operators.sequences import SESSION_GAP, number_runs


def as_spans(plays: DataFrame) -> DataFrame:
    """Convert each play to a single-play span."""
    listen_time = col("listen_time")
    spans = plays.withColumns(
        {"first_play": listen_time, "last_play": listen_time, "plays": lit(1)}
    )
    return spans.drop("listen_time")


def covering_span() -> list[Column]:
    """Return aggregate expressions that merge spans into one covering span and sum their plays."""
    return [
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        F.sum("plays").alias("plays"),
    ]


def with_session_slot(plays: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add ``slot``, a time bucket short enough that a listener's plays in it share one session."""
    return plays.withColumn("slot", window_start("listen_time", max_gap))


def slot_spans(plays: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate plays into one span per listener and slot, at most a few dozen per listener per day."""
    spans = as_spans(with_session_slot(plays, max_gap))
    return spans.groupBy("user_id", "slot").agg(*covering_span())


def number_sessions(spans: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add a per-listener ``session_number`` to spans, which may be overlapping or nested.

    A span starts a new session if it begins more than ``max_gap`` after all earlier spans ended.
    """
    window = Window.partitionBy("user_id").orderBy("first_play")
    max_previous_end = F.max("last_play").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = col("first_play") - max_previous_end <= lit(max_gap)
    return number_runs(spans, continues_session, window, "session_number")
