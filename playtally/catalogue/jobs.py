"""Catalogue jobs that read from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.catalogue import (
    collaborations,
    extracts,
    gaps,
    history,
    legacy,
    spellings,
)
from playtally.scratch import scratch_dir
from playtally.sources.tables import (
    read_catalogue,
    read_numbered_table,
    read_plays,
    read_plays_and_catalogue,
    read_table,
)


def track_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the catalogue's SCD Type 2 history, with a validity period for each version."""
    table = history.TrackHistory(spark, output or scratch_dir(spark, "track_history"))
    return _merge_pending_snapshots(
        table, read_table(spark, data_dir, "track_snapshots")
    )


def upsert_track_catalogue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert snapshots into a catalogue where withdrawn tracks keep their last known attributes."""
    table = history.CumulativeCatalogue(
        spark, output or scratch_dir(spark, "lasting_catalogue")
    )
    return _merge_pending_snapshots(
        table, read_table(spark, data_dir, "track_snapshots")
    )


def _merge_pending_snapshots(
    table: history.SnapshotMergeTable, snapshots: DataFrame
) -> DataFrame:
    """Backfill any earlier snapshots missing from the table, then merge the latest."""
    dates = extracts.SnapshotCalendar.of(snapshots).dates
    table.merge(snapshots, extracts.SnapshotCalendar(dates[:-1]))
    table.merge(snapshots, extracts.SnapshotCalendar(dates[-1:]))
    return table.read()


def catalogue_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tracks added, removed or changed between consecutive snapshots."""
    return extracts.snapshot_diff(read_table(spark, data_dir, "track_snapshots"))


def union_legacy_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and legacy catalogues using the current schema."""
    tracks = read_numbered_table(spark, data_dir, "tracks")
    legacy_tracks = read_table(spark, data_dir, "legacy_tracks")
    return legacy.union_legacy_catalogue(tracks, legacy_tracks).drop("row_index")


def catalogue_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tracks whose catalogue rows disagree on an attribute, with the plays affected."""
    tracks = read_table(spark, data_dir, "tracks")
    return gaps.catalogue_conflicts(tracks, read_plays(spark, data_dir))


def unmatched_track_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report played track ids that cannot be joined to a genre, with the reason and play count."""
    return gaps.unmatched_track_plays(
        read_plays(spark, data_dir),
        read_table(spark, data_dir, "tracks"),
        read_table(spark, data_dir, "track_snapshots"),
        read_table(spark, data_dir, "legacy_tracks"),
    )


def recoverable_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched played track ids that match a catalogue id after normalization."""
    return spellings.recoverable_track_ids(*read_plays_and_catalogue(spark, data_dir))


def genre_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case or spacing variants that split a genre's play count."""
    return spellings.genre_spelling_variants(*read_plays_and_catalogue(spark, data_dir))


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists who are directly or transitively linked by shared track credits."""
    return collaborations.artist_collaboration_groups(read_catalogue(spark, data_dir))
