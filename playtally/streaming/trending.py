"""Rank the fastest-growing tracks over a 24-hour sliding window."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    desc,
    explode,
    hour,
    inline,
    lit,
    struct,
    when,
)

from playtally.functions.wallclock import HOUR, calendar_date, window_start, week_start
from playtally.operators.plays import plays_per_track
from playtally.operators.ranking import top_k_per_group
from playtally.operators.skew import repartition_by_row_count
from playtally.sinks.layered import LayeredTable
from playtally.sinks.partitioned import MergeTable
from playtally.sources.tables import complete_plays
from playtally.streaming.base import StreamingJob

_SLIDE = timedelta(hours=6)
_SLOTS_PER_DAY = timedelta(days=1) // _SLIDE
_ADJACENT_DAY_OFFSETS = [-1, 0, 1]


def trend_ranking(slot_counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` tracks per 24-hour window by ``gain`` over the preceding 24 hours.

    ``slot_counts`` has ``plays`` per track and six-hour ``slot``. The four windows that start on a
    date, and their comparison periods, fall within that date and the two adjacent dates. Each count
    is therefore exploded to three dates, and a date's four windows are aggregated in one row.

    The input may contain partial counts. Even a popular track has only a few rows per day, so a
    single shuffle by track before the explode is enough for all the aggregations.
    """
    position = col("position")

    def sum_window_plays(first_slot: int) -> Column:
        in_window = position.between(first_slot, first_slot + _SLOTS_PER_DAY - 1)
        return F.sum(when(in_window, col("plays")).otherwise(0))

    def aggregate_window(first_slot: int) -> Column:
        start = col("day").cast("timestamp_ntz") + lit(first_slot * _SLIDE)
        plays = sum_window_plays(first_slot)
        gain = plays - sum_window_plays(first_slot - _SLOTS_PER_DAY)
        return struct(
            start.alias("window_start"), plays.alias("plays"), gain.alias("gain")
        )

    slot_of_day = hour("slot") / (_SLIDE / HOUR)
    windows = (
        repartition_by_row_count(
            slot_counts, len(_ADJACENT_DAY_OFFSETS) * slot_counts.count(), "track_id"
        )
        .withColumn("days_later", explode(lit(_ADJACENT_DAY_OFFSETS)))
        .withColumn("position", slot_of_day - col("days_later") * _SLOTS_PER_DAY)
        .groupBy(date_add(calendar_date("slot"), "days_later").alias("day"), "track_id")
        .agg(array(*map(aggregate_window, range(_SLOTS_PER_DAY))).alias("windows"))
        .select("track_id", inline("windows"))
        .filter("plays > 0")
    )
    return top_k_per_group(
        windows, ["window_start"], [desc("gain"), "track_id"], k, "trend_rank"
    )


class TrendingTracks(StreamingJob):
    """Maintain a :func:`trend_ranking` table, re-ranking only the windows near a batch's plays."""

    def __init__(self, spark: SparkSession, state_dir: str, k: int = 10):
        super().__init__(spark, state_dir)
        self._k = k
        counts_schema = "day date, slot timestamp_ntz, track_id string, plays bigint"
        self._counts = LayeredTable(
            spark, f"{state_dir}/slot_counts", counts_schema, _add_up
        )
        ranking_schema = (
            "window_start timestamp_ntz, trend_rank int, track_id string, plays bigint, "
            "gain bigint, week date"
        )
        self._ranking = MergeTable(
            spark, f"{state_dir}/ranking", ranking_schema, "week"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        plays = complete_plays(batch_df).withColumn(
            "slot", window_start("listen_time", _SLIDE)
        )
        counts = plays_per_track(
            plays.withColumn("day", calendar_date("slot")), "day", "slot"
        )
        self._counts.add(batch_id, counts.sortWithinPartitions("day"))

        # A play affects windows that start within a day of it. Recomputing those windows requires
        # the plays within a day of their start.
        batch_days = [
            day for (day,) in plays.select(calendar_date("slot")).distinct().collect()
        ]
        stale_days = _with_adjacent_days(batch_days)
        slot_counts = self._counts.parts().filter(
            col("day").isin(_with_adjacent_days(stale_days))
        )
        is_stale = calendar_date("window_start").isin(stale_days)
        ranked = trend_ranking(slot_counts.drop("day"), self._k)
        updates = ranked.withColumn("week", week_start("window_start"))
        self._ranking.merge(
            batch_id,
            _week_starts(stale_days),
            lambda existing: existing.filter(~is_stale).unionByName(
                updates.filter(is_stale)
            ),
        )

    def result(self) -> DataFrame:
        return self._ranking.read().drop("week")


def _add_up(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("day", "slot", "track_id").agg(
        F.sum("plays").alias("plays")
    )
    # Sorting files by day enables data skipping when later reads filter on day.
    return totals.sortWithinPartitions("day")


def _with_adjacent_days(days: Collection[date]) -> list[date]:
    ordinals = {
        day.toordinal() + offset for day in days for offset in _ADJACENT_DAY_OFFSETS
    }
    return [date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()]


def _week_starts(days: Collection[date]) -> set[str]:
    return {(day - timedelta(days=day.weekday())).isoformat() for day in days}
