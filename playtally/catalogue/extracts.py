"""Dates of full catalogue snapshots and diffs between consecutive snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    count_if,
    get,
    lit,
    posexplode,
    when,
)

from playtally.schemas import TRACK_COLUMNS


@dataclass(frozen=True)
class SnapshotCalendar:
    """Sorted snapshot dates. There is at most one per day, regardless of snapshot size."""

    dates: Sequence[date]

    @classmethod
    def of(cls, snapshots: DataFrame) -> SnapshotCalendar:
        """Build a calendar from the distinct ``snapshot_date`` values in ``snapshots``."""
        return cls(
            sorted(
                day for (day,) in snapshots.select("snapshot_date").distinct().collect()
            )
        )

    def number_of(self, snapshot_date: Column) -> Column:
        """Return the 1-based position of ``snapshot_date`` in the calendar."""
        return array_position(self._array(), snapshot_date).cast("int")

    def date_after(self, position: Column) -> Column:
        """Return the date of the snapshot after 1-based ``position``, or null after the last."""
        return get(self._array(), position)

    def in_force_on(self, day: Column) -> Column:
        """Return the latest snapshot date on or before ``day``, or null if there is none."""

        def binary_search(dates: Sequence[date | None]) -> Column:
            if len(dates) == 1:
                return lit(dates[0]).cast("date")
            middle = len(dates) // 2
            earlier = binary_search(dates[:middle])
            later = binary_search(dates[middle:])
            return when(day >= dates[middle], later).otherwise(earlier)

        return binary_search([None, *self.dates])

    def _array(self) -> Column:
        return lit(list(self.dates)).cast("array<date>")


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Return the tracks added, removed or changed between consecutive snapshots.

    Each row is emitted for its own snapshot and as the previous state of the next one. All
    consecutive pairs can then be compared by grouping, in a single pass with null-safe equality.
    """
    calendar = SnapshotCalendar.of(snapshots)
    snapshot_date = col("snapshot_date")
    diff_dates = array(
        calendar.date_after(calendar.number_of(snapshot_date)), snapshot_date
    )
    in_new, in_old = col("now"), col("before")
    presence_aggs = [bool_or(in_new).alias("now"), bool_or(in_old).alias("before")]
    return (
        snapshots.filter(col("track_id").isNotNull())
        .select(*TRACK_COLUMNS, posexplode(diff_dates).alias("role", "snapshot_date"))
        .filter(snapshot_date.isin(list(calendar.dates[1:])))
        .withColumns({"before": col("role") == 0, "now": col("role") == 1})
        .groupBy("snapshot_date", *TRACK_COLUMNS)
        .agg(*presence_aggs)
        .groupBy("snapshot_date", "track_id", "track_genre")
        .agg(
            *presence_aggs,
            count_if(in_new & ~in_old).alias("rows_added"),
            count_if(in_old & ~in_new).alias("rows_removed"),
        )
        .groupBy("snapshot_date", "track_id")
        .agg(
            when(~bool_or(in_old), "added")
            .when(~bool_or(in_new), "removed")
            .otherwise("changed")
            .alias("change_type"),
            F.sum("rows_added").alias("rows_added"),
            F.sum("rows_removed").alias("rows_removed"),
            bool_or(col("track_genre").isNotNull() & (in_new != in_old)).alias(
                "genres_changed"
            ),
        )
        .filter("rows_added > 0 OR rows_removed > 0")
    )
