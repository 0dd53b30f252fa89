"""Maintain running totals and sessions for each listener."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from playtally.functions.buckets import hash_bucket
from playtally.functions.wallclock import calendar_date
from playtally.operators.sequences import SESSION_GAP
from playtally.operators.spans import (
    as_spans,
    covering_span,
    number_sessions,
    slot_spans,
)
from playtally.sinks.layered import LayeredTable
from playtally.sinks.partitioned import MergeTable
from playtally.sources.tables import complete_plays
from playtally.streaming.base import StreamingJob

_SPAN_SCHEMA = (
    "user_id bigint, first_play timestamp_ntz, last_play timestamp_ntz, plays bigint"
)

# Few sessions last longer than this.
_LONG_SESSION = timedelta(hours=6)


class ListenerState(StreamingJob):
    """Maintain each listener's play count, first play and latest play.

    A late-arriving play never overwrites a more recent one.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        schema = f"{_SPAN_SCHEMA}, last_seq bigint, last_track_id string"
        self._listeners = LayeredTable(
            spark, f"{state_dir}/listeners", schema, _merge_listener_states
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        play_spans = as_spans(complete_plays(batch_df)).withColumnsRenamed(
            {"seq": "last_seq", "track_id": "last_track_id"}
        )
        self._listeners.add(batch_id, _merge_listener_states(play_spans))

    def result(self) -> DataFrame:
        states = self._listeners.read()
        return states.select(
            "user_id", "plays", "first_play", "last_play", "last_track_id"
        )


def _merge_listener_states(states: DataFrame) -> DataFrame:
    latest = F.max(struct("last_play", "last_seq", "last_track_id"))
    return states.groupBy("user_id").agg(
        *covering_span(),
        latest.last_seq.alias("last_seq"),
        latest.last_track_id.alias("last_track_id"),
    )


class ListeningSessions(StreamingJob):
    """Sessionize plays incrementally. A late-arriving play can extend a session or merge two.

    Sessions are partitioned by start date and listener hash bucket; the few long sessions have a
    separate partition per bucket. A play can thus affect at most three partitions, and a batch
    rewrites only those. ``num_buckets`` must not change once the table exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        max_gap: timedelta = SESSION_GAP,
        num_buckets: int = 4,
    ):
        super().__init__(spark, state_dir)
        self._max_gap = max_gap
        self._buckets = num_buckets
        schema = f"{_SPAN_SCHEMA}, shelf string"
        self._sessions = MergeTable(spark, f"{state_dir}/sessions", schema, "shelf")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        spans = slot_spans(complete_plays(batch_df), self._max_gap).drop("slot")
        min_date = calendar_date(col("first_play") - lit(self._max_gap + _LONG_SESSION))
        max_date = calendar_date(col("last_play") + lit(self._max_gap))
        days = explode(array_append(sequence(min_date, max_date), lit(None)))
        affected = spans.withColumn("day", days).withColumn(
            "shelf", self._shelf(col("day"))
        )
        self._sessions.merge(
            batch_id,
            self._sessions.partitions_of(affected),
            lambda existing: self._join_up(existing.drop("shelf").unionByName(spans)),
        )

    def _shelf(self, day: Column) -> Column:
        partition_prefix = coalesce(day.cast("string"), lit("long"))
        return concat_ws("_", partition_prefix, hash_bucket("user_id", self._buckets))

    def _join_up(self, spans: DataFrame) -> DataFrame:
        is_short = col("last_play") <= col("first_play") + lit(_LONG_SESSION)
        return (
            number_sessions(spans, self._max_gap)
            .groupBy("user_id", "session_number")
            .agg(*covering_span())
            .withColumn(
                "shelf", self._shelf(when(is_short, calendar_date("first_play")))
            )
        )

    def result(self) -> DataFrame:
        return self._sessions.read().drop("shelf")
