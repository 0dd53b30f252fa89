"""KPI tables keyed by calendar date, where each date can be restated independently."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, trunc, when

from playtally.functions.wallclock import calendar_date, timestamp_ntz_lit
from playtally.kpis.genre import genre_kpis
from playtally.kpis.hourly import KPI_COLUMNS, hourly_kpis
from playtally.operators.joins import lookup_join
from playtally.operators.plays import with_hour, with_listen_date
from playtally.scratch import materialize
from playtally.sinks.partitioned import MergeTable, PartitionedTable

_DAILY_GENRE_SCHEMA = (
    "listen_date date, track_genre string, joined_rows bigint, listen_count bigint, "
    "avg_track_duration double, popularity_index double, track_id string"
)
_DATED_HOURLY_SCHEMA = (
    "listen_date date, hour int, unique_listeners bigint, top_artist_per_hour string, "
    "track_diversity_index double, inserted_on date, updated_on date, stated_at timestamp_ntz, "
    "listen_month date"
)
_DATE_HOUR_KEYS = ("listen_date", "hour")
_MICROSECOND = timedelta(microseconds=1)


def backfill_daily_genre_kpis(
    plays: DataFrame,
    tracks: DataFrame,
    path: str,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Write daily genre KPIs, partitioned by listen date, and return the table.

    All dates are computed in one pass. If ``dates`` is given, only those partitions are recomputed
    and overwritten.
    """
    table = PartitionedTable(
        plays.sparkSession, path, _DAILY_GENRE_SCHEMA, "listen_date"
    )
    plays = with_listen_date(plays)
    if dates is None:
        table.overwrite(genre_kpis(plays, tracks, by=["listen_date"]))
    else:
        backfill_plays = plays.filter(col("listen_date").isin(*dates))
        backfill_kpis = materialize(
            genre_kpis(backfill_plays, tracks, by=["listen_date"]), "rerun"
        )
        empty_partitions = {day.isoformat() for day in dates} - table.partitions_of(
            backfill_kpis
        )
        table.replace_partitions(backfill_kpis, emptied=empty_partitions)
    return table.read()


class DatedHourlyKpis:
    """Hourly KPIs per calendar date, restated when a delivery contains late-arriving plays."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, _DATED_HOURLY_SCHEMA, "listen_month")

    def restate(self, plays: DataFrame, tracks: DataFrame, through: datetime) -> None:
        """Upsert KPIs for the plays delivered by ``through``, unless they are already merged.

        The table stores ``through`` as a high-water mark, and each call recomputes the hours with
        plays delivered since the previous one, so it can run at any time of day and skip days.
        Distinct counts are not additive, so ``plays`` must be the full log.
        """
        version = (through - datetime.min) // _MICROSECOND
        last_version = self._table.version()
        if self._table.has_merged(version):
            return
        delivered_at = col("delivered_at")
        delivered_plays = with_hour(
            with_listen_date(plays.filter(delivered_at <= timestamp_ntz_lit(through)))
        )
        # The lower bound is inclusive because more files may have arrived with the same timestamp.
        high_water_mark = datetime.min + (last_version or 0) * _MICROSECOND
        affected_hours = materialize(
            delivered_plays.filter(delivered_at >= timestamp_ntz_lit(high_water_mark))
            .groupBy(*_DATE_HOUR_KEYS)
            .agg(
                calendar_date(F.min(delivered_at)).alias("inserted_on"),
                calendar_date(F.max(delivered_at)).alias("updated_on"),
            ),
            "touched-hours",
        )
        if last_version is not None:
            # Filter on literal dates to enable partition pruning on a date-partitioned log.
            dates = [
                day
                for (day,) in affected_hours.select("listen_date").distinct().collect()
            ]
            pruned_plays = delivered_plays.filter(col("listen_date").isin(dates))
            delivered_plays = lookup_join(
                pruned_plays, affected_hours, _DATE_HOUR_KEYS, "left_semi"
            )
        updates = (
            hourly_kpis(delivered_plays, tracks, by=_DATE_HOUR_KEYS)
            .select(*_DATE_HOUR_KEYS, *KPI_COLUMNS)
            .join(affected_hours, list(_DATE_HOUR_KEYS))
            .withColumn("stated_at", timestamp_ntz_lit(through))
            .withColumn("listen_month", trunc("listen_date", "month"))
        )
        self._table.upsert(version, updates, _keep_latest)

    def read(self, delivery_date: date | None) -> DataFrame:
        """Return the stored KPIs, with each row's ``last_action`` on the latest delivery date."""
        last_action = (
            when(col("inserted_on") == delivery_date, "inserted")
            .when(col("updated_on") == delivery_date, "updated")
            .otherwise("unchanged")
        )
        stored = self._table.read()
        return stored.select(
            *_DATE_HOUR_KEYS, *KPI_COLUMNS, last_action.alias("last_action")
        )


def _keep_latest(kpi_versions: DataFrame) -> DataFrame:
    return kpi_versions.groupBy("listen_month", *_DATE_HOUR_KEYS).agg(
        *(max_by(name, "stated_at").alias(name) for name in KPI_COLUMNS),
        F.min("inserted_on").alias("inserted_on"),
        F.max("updated_on").alias("updated_on"),
        F.max("stated_at").alias("stated_at"),
    )
