"""Update KPIs incrementally, reading only new play files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from playtally.concurrency import run_concurrently
from playtally.functions.parsing import to_integer
from playtally.functions.wallclock import HOUR, window_start, week_start
from playtally.kpis import genre, hourly
from playtally.kpis.tables import read_kpi_tables, write_kpi_tables
from playtally.operators.plays import plays_per_track, with_hour
from playtally.operators.stacking import stack
from playtally.sinks.layered import LayeredTable
from playtally.sinks.partitioned import MergeTable
from playtally.sources.landing import FILE_ORDER
from playtally.sources.tables import complete_plays
from playtally.streaming.base import StreamingJob


class IncrementalKpis(StreamingJob):
    """Maintain the genre and hourly KPI tables, with the same results as a full recompute.

    State consists of two aggregates: play counts per hour of day and track, and distinct listeners
    per hour. They grow with tracks and listeners, not with time. The catalogue is joined when the
    KPI tables are written, so catalogue changes also apply to historical plays.
    """

    def __init__(self, spark: SparkSession, state_dir: str, tracks: DataFrame):
        super().__init__(spark, state_dir)
        self._tracks = tracks
        counts_schema = "hour int, track_id string, plays bigint, first_played bigint"
        merge_counts = partial(genre.sum_track_plays, by=hourly.BY_HOUR)
        self._counts = LayeredTable(
            spark, f"{state_dir}/track_plays", counts_schema, merge_counts
        )
        self._listeners = LayeredTable(
            spark,
            f"{state_dir}/listeners",
            "hour int, user_id bigint",
            lambda df: df.distinct(),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        plays = with_hour(complete_plays(batch_df))
        counts = genre.count_track_plays(plays, hourly.BY_HOUR)
        listeners = plays.select("hour", "user_id").distinct()
        run_concurrently(
            self.spark,
            {
                "counts": partial(self._counts.add, batch_id, counts),
                "listeners": partial(self._listeners.add, batch_id, listeners),
            },
        )

    def _columns_of_record(self) -> dict[str, Column]:
        """Match the daily job: accept any ``user_id`` and use file order if ``seq`` is null."""
        seq = to_integer(col("seq"))
        sort_key = struct(
            seq.isNull().alias("unnumbered"), seq.alias("seq"), *FILE_ORDER
        )
        return {
            **super()._columns_of_record(),
            "seq": sort_key,
            "user_id": col("user_id"),
        }

    def catch_up(self, landing_dir: str, *args, **kwargs) -> None:
        """Merge the new files, then overwrite both KPI tables."""
        super().catch_up(landing_dir, *args, **kwargs)
        counts = self._counts.read()
        listeners = self._listeners.read()
        genre_kpis = genre.genre_kpis_from_counts(
            genre.sum_track_plays(counts), self._tracks
        )
        hourly_kpis = hourly.hourly_kpis_from_counts(counts, listeners, self._tracks)
        write_kpi_tables(
            {
                "genre_kpis": genre.format_genre_table(genre_kpis),
                "hourly_kpis": hourly.format_hourly_table(hourly_kpis),
            },
            self.state_dir,
        )

    def result(self) -> DataFrame:
        return stack(read_kpi_tables(self.spark, self.state_dir), "kpi_table")


class GenreWindows(StreamingJob):
    """Maintain each genre's joined row count, mean duration and popularity index per hourly window.

    Each batch is pre-aggregated by hour and track before the catalogue join. Only sums are stored,
    so a late-arriving play is simply added to its window.
    """

    _SUMS = ("joined_rows", "total_duration", "popularity_index")

    def __init__(self, spark: SparkSession, state_dir: str, tracks: DataFrame):
        super().__init__(spark, state_dir)
        self._listings = genre.aggregate_track_genres(tracks)
        schema = (
            "window_start timestamp_ntz, track_genre string, joined_rows bigint, "
            "total_duration double, popularity_index double, week date"
        )
        self._windows = MergeTable(spark, f"{state_dir}/windows", schema, "week")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        plays = complete_plays(batch_df).withColumn(
            "window_start", window_start("listen_time", HOUR)
        )
        partial_sums = (
            plays_per_track(plays, "window_start")
            .join(self._listings, "track_id")
            .groupBy("window_start", "track_genre")
            .agg(
                genre.joined_row_count().alias("joined_rows"),
                genre.play_weighted_sum("duration").alias("total_duration"),
                genre.play_weighted_sum("score").alias("popularity_index"),
                week_start("window_start").alias("week"),
            )
        )
        self._windows.upsert(batch_id, partial_sums, self._add_up)

    def _add_up(self, partial_sums: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in self._SUMS)
        return partial_sums.groupBy("window_start", "track_genre", "week").agg(*totals)

    def result(self) -> DataFrame:
        return self._windows.read().select(
            "window_start",
            "track_genre",
            "joined_rows",
            (col("total_duration") / col("joined_rows")).alias("avg_track_duration"),
            "popularity_index",
        )
