"""Audit the warehouse load history for missed loads and metric drift."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from playtally.functions.wallclock import calendar_date, timestamp_ntz_lit
from playtally.kpis import genre, hourly
from playtally.operators.plays import with_hour
from playtally.operators.stacking import stack, union_by_name
from playtally.scratch import materialize

_GENRE_METRICS = ("listen_count", "avg_track_duration", "popularity_index")
_HOURLY_METRICS = ("unique_listeners", "track_diversity_index")
_DRIFT_VALUE_COLUMNS = ("previous_value", "baseline_value", "current_value")


def audit_loads(
    genre_loads: DataFrame, hourly_loads: DataFrame, plays: DataFrame
) -> DataFrame:
    """Return the load ``status`` of each date from the first load to the last.

    A load is complete if both tables contain its ``loaded_at``. A date is ``missed`` if it has no
    loads, ``partial`` if none is complete, ``repeated`` if it has ``surplus_rows`` beyond one per
    genre and hour, and ``ok`` otherwise. ``overdue_plays`` counts plays delivered before the date
    began, but not before ``last_complete``, the latest complete load as of that date.
    """
    genre_keys = genre_loads.select("loaded_at", col("track_genre").alias("group"))
    hourly_keys = hourly_loads.select(
        "loaded_at", col("hour").cast("string").alias("group")
    )
    loaded_rows = stack({"genre": genre_keys, "hourly": hourly_keys}, "table")
    loaded_rows = loaded_rows.withColumn("load_date", calendar_date("loaded_at"))
    duplicate_count = count("*") - count_distinct(struct("table", "group"))
    is_complete = col("tables") == 2
    daily_loads = (
        loaded_rows.groupBy("load_date", "loaded_at")
        .agg(count_distinct("table").alias("tables"))
        .groupBy("load_date")
        .agg(
            count("*").alias("loads"),
            count_if(is_complete).alias("complete_loads"),
            F.max(when(is_complete, col("loaded_at"))).alias("completed"),
        )
        .join(
            loaded_rows.groupBy("load_date").agg(duplicate_count.alias("surplus_rows")),
            "load_date",
        )
    )
    daily_loads = materialize(daily_loads, "load-dates")
    date_spine = daily_loads.agg(
        sequence(F.min("load_date"), F.max("load_date")).alias("dates")
    )
    date_spine = date_spine.select(
        explode("dates").alias("load_date"), lit(True).alias("audited")
    )

    # Count plays per date in a single scan. Every DataFrame from here on has one row per date.
    daily_deliveries = (
        plays.select("delivered_at", calendar_date("delivered_at").alias("load_date"))
        .join(
            broadcast(daily_loads.select("load_date", "completed")), "load_date", "left"
        )
        .groupBy("load_date")
        .agg(
            count("*").alias("delivered"),
            count_if(col("delivered_at") < col("completed")).alias("in_time"),
        )
    )
    cumulative_window = Window.orderBy("load_date")
    delivered_earlier = F.sum("delivered").over(cumulative_window) - col("delivered")
    loaded_plays = when(
        isnotnull("completed"), col("earlier") + col("in_time")
    ).otherwise(0)
    status = (
        when(col("loads") == 0, "missed")
        .when(col("complete_loads") == 0, "partial")
        .when(col("surplus_rows") > 0, "repeated")
        .otherwise("ok")
    )
    overdue_plays = greatest(
        col("earlier") - F.max(loaded_plays).over(cumulative_window), lit(0)
    )
    return (
        date_spine.join(daily_loads, "load_date", "left")
        .join(daily_deliveries, "load_date", "full")
        .fillna(0)
        .withColumn("earlier", delivered_earlier)
        .withColumn("status", status)
        .withColumn("last_complete", F.max("completed").over(cumulative_window))
        .withColumn("overdue_plays", overdue_plays)
        .filter("audited")
        .drop("audited", "completed", "delivered", "in_time", "earlier")
    )


def detect_load_drift(
    genre_loads: DataFrame,
    hourly_loads: DataFrame,
    plays: DataFrame,
    tracks: DataFrame,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compare the last loaded, baseline and current value of each genre and hourly metric.

    ``baseline_value`` is recomputed from the plays delivered before the table's latest load. If it
    is within the relative ``tolerance`` of ``previous_value``, the change to ``current_value`` is
    ``explained`` by later plays; otherwise it is ``drift``. A metric with no current value is
    ``gone``, and one with no previous value is ``new``.
    """
    genre_load, before_genre_load = _latest_load(
        genre_loads, "track_genre", _GENRE_METRICS
    )
    hourly_load, before_hourly_load = _latest_load(
        hourly_loads, "hour", _HOURLY_METRICS
    )

    # Pre-aggregate so that all four KPI tables need only two scans of the play log.
    plays = with_hour(plays)
    counts = materialize(
        plays.groupBy("hour", "track_id").agg(
            count("*").alias("all"),
            count_if(before_genre_load).alias("for_genres"),
            count_if(before_hourly_load).alias("for_hours"),
        ),
        "track-plays",
    )
    listeners = materialize(
        plays.groupBy("hour", "user_id").agg(
            count("*").alias("all"), count_if(before_hourly_load).alias("for_hours")
        ),
        "listeners",
    )

    def get_play_counts(count_col: str) -> DataFrame:
        played_tracks = counts.filter(col(count_col) > 0)
        return played_tracks.withColumns(
            {"plays": col(count_col), "first_played": lit(0)}
        )

    def compute_genre_metrics(count_col: str) -> DataFrame:
        kpis = genre.genre_kpis_from_counts(
            genre.sum_track_plays(get_play_counts(count_col)), tracks
        )
        return _figures(kpis, "track_genre", _GENRE_METRICS)

    def compute_hourly_metrics(count_col: str) -> DataFrame:
        active_listeners = listeners.filter(col(count_col) > 0)
        kpis = hourly.hourly_kpis_from_counts(
            get_play_counts(count_col), active_listeners, tracks
        )
        return _figures(kpis, "hour", _HOURLY_METRICS)

    versions = (
        union_by_name([genre_load, hourly_load]),
        union_by_name(
            [compute_genre_metrics("for_genres"), compute_hourly_metrics("for_hours")]
        ),
        union_by_name([compute_genre_metrics("all"), compute_hourly_metrics("all")]),
    )
    previous, baseline, current = map(col, _DRIFT_VALUE_COLUMNS)
    status = (
        when(current.isNull(), "gone")
        .when(previous.isNull(), "new")
        .when(F.abs(baseline - previous) <= tolerance * F.abs(previous), "explained")
        .otherwise("drift")
    )
    return (
        stack(dict(zip(_DRIFT_VALUE_COLUMNS, versions)), "version")
        .groupBy("figure", "group_key")
        .pivot("version", list(_DRIFT_VALUE_COLUMNS))
        .max("value")
        .withColumn("status", status)
    )


def _latest_load(
    loads: DataFrame, group_col: str, metric_cols: tuple[str, ...]
) -> tuple[DataFrame, Column]:
    """Return the metrics of a table's latest load and a predicate for plays delivered before it.

    Non-finite metric values are replaced with null.
    """
    latest_loaded_at: datetime | None = loads.agg(F.max("loaded_at")).first()[0]
    latest_rows = (
        loads.filter(col("loaded_at") == timestamp_ntz_lit(latest_loaded_at))
        .groupBy(group_col)
        .agg(*(max_by(name, "row_id").alias(name) for name in metric_cols))
    )
    finite_value = when(F.abs("value") < float("inf"), col("value"))
    metrics = _figures(latest_rows, group_col, metric_cols).withColumn(
        "value", finite_value
    )
    return metrics, col("delivered_at") < timestamp_ntz_lit(latest_loaded_at)


def _figures(
    kpis: DataFrame, group_col: str, metric_cols: tuple[str, ...]
) -> DataFrame:
    """Unpivot the metric columns into (``group_key``, ``figure``, ``value``) rows."""
    values = (col(name).cast("double") for name in metric_cols)
    wide_metrics = kpis.select(
        col(group_col).cast("string").alias("group_key"), *values
    )
    return wide_metrics.filter("group_key IS NOT NULL").unpivot(
        "group_key", list(metric_cols), "figure", "value"
    )
