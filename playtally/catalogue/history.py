"""Persistent tables built from snapshots: SCD Type 2 track history and a cumulative catalogue."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    sort_array,
    transform,
)

from playtally.catalogue.extracts import SnapshotCalendar
from playtally.operators.joins import lookup_join
from playtally.operators.stacking import union_by_name
from playtally.schemas import TRACK_COLUMNS, TRACK_SCHEMA
from playtally.sinks.partitioned import MergeTable, Partitions


class SnapshotMergeTable(ABC):
    """Base class for persistent tables that merge full catalogue snapshots in any order."""

    _layout: str
    _partition_by: str

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, self._layout, self._partition_by)

    def merge(
        self, snapshots: DataFrame, calendar: SnapshotCalendar | None = None
    ) -> None:
        """Merge all ``snapshots``, or only those in ``calendar``, in one pass.

        The merge is idempotent: previously merged snapshots are skipped. A late-arriving snapshot
        produces the same table as if it had arrived in order. Rows with a null track id are
        ignored.
        """
        known = [date.fromisoformat(name) for name in self._table.inputs()]
        new = sorted(
            set((calendar or SnapshotCalendar.of(snapshots)).dates) - set(known)
        )
        if not new:
            return
        new_rows = snapshots.filter(
            col("snapshot_date").isin(new) & col("track_id").isNotNull()
        )
        self._table.merge(
            len(known) + len(new),
            self._open_partitions(known, new),
            lambda existing: self._merged(existing, new_rows, known, new),
            inputs=[day.isoformat() for day in sorted(known + new)],
        )

    def read(self) -> DataFrame:
        """Read the stored table."""
        return self._table.read()

    @abstractmethod
    def _open_partitions(self, known: list[date], new: list[date]) -> Partitions:
        """Return the partitions that may change when ``new`` dates are added to ``known`` ones."""

    @abstractmethod
    def _merged(
        self,
        existing: DataFrame,
        snapshots: DataFrame,
        known: list[date],
        new: list[date],
    ) -> DataFrame:
        """Return the affected partitions' ``existing`` rows merged with the new ``snapshots``."""


class TrackHistory(SnapshotMergeTable):
    """SCD Type 2 history of catalogue rows, each version valid over ``[valid_from, valid_to)``.

    The table is partitioned by ``valid_to``. A merge reads and rewrites only the current versions
    and adds a partition for those that it closes, so its cost does not grow with the history.
    A late-arriving snapshot also reprocesses the versions that were closed after its date.
    """

    _layout = f"{TRACK_SCHEMA}, valid_from date, valid_to date, is_current boolean"
    _partition_by = "valid_to"

    def _open_partitions(self, known: list[date], new: list[date]) -> Partitions:
        return [None, *(day.isoformat() for day in known if day > new[0])]

    def _merged(
        self,
        existing: DataFrame,
        snapshots: DataFrame,
        known: list[date],
        new: list[date],
    ) -> DataFrame:
        # Number snapshots from 1, starting at the earliest new one. The preceding snapshot is 0.
        later = [day for day in known if day > new[0]]
        calendar = SnapshotCalendar(sorted(new + later))
        replayed = lit([day for day in known if day < new[0]][-1:] + later).cast(
            "array<date>"
        )

        def is_valid_on(day: Column) -> Column:
            return (col("valid_from") <= day) & (
                col("is_current") | (day < col("valid_to"))
            )

        restored = existing.withColumn(
            "snapshot_date", explode(F.filter(replayed, is_valid_on))
        )
        combined = union_by_name([snapshots, restored]).withColumn(
            "extract", calendar.number_of(col("snapshot_date"))
        )

        # Gaps and islands: an island starts where the version is absent from the previous
        # snapshot, and ends where it is absent from the next one.
        def find_boundaries(offset: int) -> Column:
            return array_except("seen_in", transform("seen_in", lambda n: n + offset))

        starts = find_boundaries(1)
        ends = find_boundaries(-1)
        islands = arrays_zip(starts.alias("first"), ends.alias("last"))
        start_date = calendar.date_after(col("first") - 1)
        return (
            combined.groupBy(*TRACK_COLUMNS)
            .agg(
                sort_array(collect_set("extract")).alias("seen_in"),
                F.min("valid_from").alias("stored_from"),
            )
            .select("*", inline(islands))
            .withColumn("valid_from", coalesce(start_date, "stored_from"))
            .withColumn("valid_to", calendar.date_after(col("last")))
            .withColumn("is_current", col("valid_to").isNull())
        )


class CumulativeCatalogue(SnapshotMergeTable):
    """Every track ever listed, with its rows from the latest snapshot that contained it.

    Withdrawn tracks are soft-deleted: they keep their last attributes with ``active`` set to
    false, so their historical plays can still be matched.
    """

    _layout = f"{TRACK_SCHEMA}, first_seen date, last_seen date, active boolean"
    _partition_by = "active"

    def _open_partitions(self, known: list[date], new: list[date]) -> Partitions:
        return ("true", "false")

    def _merged(
        self,
        existing: DataFrame,
        snapshots: DataFrame,
        known: list[date],
        new: list[date],
    ) -> DataFrame:
        snapshot_date = col("snapshot_date")
        combined = snapshots.select(
            *TRACK_COLUMNS,
            snapshot_date.alias("first_seen"),
            snapshot_date.alias("last_seen"),
        ).unionByName(existing.drop("active"))
        versions = combined.groupBy(*TRACK_COLUMNS).agg(
            F.max("last_seen").alias("last_seen")
        )
        date_ranges = combined.groupBy("track_id").agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        latest = lookup_join(
            versions, date_ranges, ["track_id", "last_seen"], skew_of=combined
        )
        return latest.withColumn("active", col("last_seen") == max(known + new))
