"""Operators on each listener's plays in time order.

Most listeners' plays fit in one task and are sorted by a single window. A shared or bot account
can heavily skew the log, so its plays are sorted only within short time slices, which are then
merged using their one or two boundary rows. Regardless of play volume, an account has at most one
slice per ``slice_length`` interval.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lag, lead, lit, when

from playtally.functions.wallclock import window_start
from playtally.operators.skew import KeySkewStats, transform_with_skew_handling
from playtally.schemas import PLAY_KEY

SESSION_GAP = timedelta(minutes=30)
SLICE_LENGTH = timedelta(minutes=10)

_PLAY_ORDER = ("listen_time", "seq")


def distinct_plays(plays: DataFrame) -> DataFrame:
    """Deduplicate plays, keeping the ``seq`` of the first delivery."""
    return plays.groupBy(*PLAY_KEY).agg(F.min("seq").alias("seq"))


def number_runs(
    rows: DataFrame, continues_run: Column, order: WindowSpec, run_col: str
) -> DataFrame:
    """Add a 1-based run number that increments wherever ``continues_run`` is false or null.

    Rows that tie in ``order`` get the same number.
    """
    flagged_df = rows.withColumn(run_col, ~continues_run.eqNullSafe(True))
    return flagged_df.withColumn(run_col, count_if(run_col).over(order))


def consecutive_play_pairs(
    plays: DataFrame,
    max_gap: timedelta = SESSION_GAP,
    slice_length: timedelta = SLICE_LENGTH,
    sizes: KeySkewStats | None = None,
) -> DataFrame:
    """Pair each distinct play with the listener's next play, if it occurs within ``max_gap``.

    Returns ``user_id``, ``track_id``, ``listen_time``, ``next_track_id`` and ``next_time``.
    """
    pairs_df = transform_with_skew_handling(
        plays,
        "user_id",
        ordinary=lambda rows: _with_next_play(
            distinct_plays(rows), _play_order_window()
        ),
        hot=partial(_with_next_play_by_slices, slice_length=slice_length),
        sizes=sizes,
    )
    return pairs_df.filter(col("next_time") - col("listen_time") <= lit(max_gap)).drop(
        "seq"
    )


def _play_order_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy("user_id", *partition_cols).orderBy(*_PLAY_ORDER)


def _with_next_play(plays: DataFrame, order: WindowSpec) -> DataFrame:
    lead_exprs = {"next_track_id": lead("track_id"), "next_time": lead("listen_time")}
    return plays.withColumns(
        {name: expr.over(order) for name, expr in lead_exprs.items()}
    )


def _with_next_play_by_slices(plays: DataFrame, slice_length: timedelta) -> DataFrame:
    sliced_df = (
        distinct_plays(plays)
        .withColumn("slice", window_start("listen_time", slice_length))
        .withColumn(
            "opens_slice", lag("listen_time").over(_play_order_window("slice")).isNull()
        )
        .transform(_with_next_play, _play_order_window("slice"))
        .withColumn("closes_slice", col("next_time").isNull())
    )
    boundary_df = _with_next_play(
        sliced_df.filter("opens_slice OR closes_slice"), _play_order_window()
    )
    pairs_df = sliced_df.filter("NOT closes_slice").unionByName(
        boundary_df.filter("closes_slice")
    )
    return pairs_df.drop("slice", "opens_slice", "closes_slice")


def same_track_runs(
    plays: DataFrame,
    max_gap: timedelta,
    min_plays: int,
    slice_length: timedelta = SLICE_LENGTH,
) -> DataFrame:
    """Find each listener's runs of at least ``min_plays`` consecutive distinct plays of one track.

    A run ends at a different track or a gap longer than ``max_gap``. Returns
    ``user_id``, ``track_id``, ``run_start``, ``run_end`` and ``plays``.
    """

    def find_runs(rows: DataFrame) -> DataFrame:
        return _runs_within(distinct_plays(rows), [], max_gap).drop("run")

    # Keep slices longer than max_gap so a run can only continue into the adjacent slice.
    length = max(slice_length, max_gap + timedelta(seconds=1))
    find_sliced_runs = partial(
        _runs_by_slices, max_gap=max_gap, min_plays=min_plays, slice_length=length
    )
    return transform_with_skew_handling(
        plays, "user_id", find_runs, find_sliced_runs
    ).filter(col("plays") >= min_plays)


def _continues_track_run(
    start_col: str, end_col: str, order: WindowSpec, max_gap: timedelta
) -> Column:
    same_track = col("track_id") == lag("track_id").over(order)
    return same_track & (col(start_col) - lag(end_col).over(order) <= lit(max_gap))


def _runs_within(
    plays: DataFrame, partition_cols: list[str], max_gap: timedelta, *flags: str
) -> DataFrame:
    """Aggregate each group into numbered runs of any length, OR-ing each flag over a run's plays."""
    order = _play_order_window(*partition_cols)
    continues_run = _continues_track_run("listen_time", "listen_time", order, max_gap)
    return (
        number_runs(plays, continues_run, order, "run")
        .groupBy("user_id", *partition_cols, "run", "track_id")
        .agg(
            F.min("listen_time").alias("run_start"),
            F.max("listen_time").alias("run_end"),
            count("*").alias("plays"),
            *(bool_or(flag).alias(flag) for flag in flags),
        )
    )


def _runs_by_slices(
    plays: DataFrame, max_gap: timedelta, min_plays: int, slice_length: timedelta
) -> DataFrame:
    boundary_flags = {
        "opens_slice": lag("listen_time").over(_play_order_window("slice")).isNull(),
        "closes_slice": lead("listen_time").over(_play_order_window("slice")).isNull(),
    }
    sliced_df = distinct_plays(plays).withColumn(
        "slice", window_start("listen_time", slice_length)
    )

    # Only runs at a slice boundary can span slices. Interior runs are already complete, so they
    # are partitioned by slice to keep the per-listener window small.
    at_boundary = col("opens_slice") | col("closes_slice")
    slice_runs_df = (
        _runs_within(
            sliced_df.withColumns(boundary_flags), ["slice"], max_gap, *boundary_flags
        )
        .filter(at_boundary | (col("plays") >= min_plays))
        .withColumn("whole_in", when(~at_boundary, col("slice")))
    )
    order = Window.partitionBy("user_id", "whole_in").orderBy("slice", "run")
    continues_run = col("opens_slice") & _continues_track_run(
        "run_start", "run_end", order, max_gap
    )
    return (
        number_runs(slice_runs_df, continues_run, order, "joined_run")
        .groupBy("user_id", "whole_in", "joined_run", "track_id")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("plays").alias("plays"),
        )
        .drop("whole_in", "joined_run")
    )
