"""Incremental table updates are idempotent and independent of load order."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from playtally.catalogue.extracts import SnapshotCalendar
from playtally.catalogue.history import CumulativeCatalogue, TrackHistory
from playtally.playlog import jobs
from playtally.sources.tables import read_table
from tests.support import assert_same_rows, data_files


@pytest.mark.parametrize("kind", [TrackHistory, CumulativeCatalogue])
def test_incremental_snapshots_with_replays_match_full_load(
    spark, odd_dir, tmp_path, kind
):
    snapshots_df = read_table(spark, odd_dir, "track_snapshots")
    full_table = kind(spark, str(tmp_path / "a"))
    incremental_table = kind(spark, str(tmp_path / "b"))
    full_table.merge(snapshots_df)
    dates = SnapshotCalendar.of(snapshots_df).dates
    for snapshot_date in [*dates, dates[-1], dates[0]]:
        incremental_table.merge(
            snapshots_df.filter(col("snapshot_date") == snapshot_date)
        )
    assert_same_rows(incremental_table.read(), full_table.read())


def test_closed_versions_are_never_rewritten(spark, odd_dir, tmp_path):
    snapshots_df = read_table(spark, odd_dir, "track_snapshots")
    history = TrackHistory(spark, str(tmp_path))
    dates = SnapshotCalendar.of(snapshots_df).dates
    history.merge(snapshots_df, SnapshotCalendar(dates[:2]))
    closed_version_files = data_files(tmp_path / f"valid_to={dates[1]}")
    history.merge(snapshots_df)
    assert closed_version_files <= data_files(tmp_path)


@pytest.mark.parametrize("job", [jobs.compact_play_log, jobs.merge_new_plays])
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    first_result = job(spark, odd_dir, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), first_result)


@pytest.mark.parametrize("kind", [TrackHistory, CumulativeCatalogue])
def test_out_of_order_snapshots_match_full_load(spark, odd_dir, tmp_path, kind):
    snapshots_df = read_table(spark, odd_dir, "track_snapshots")
    full_table = kind(spark, str(tmp_path / "a"))
    incremental_table = kind(spark, str(tmp_path / "b"))
    full_table.merge(snapshots_df)
    dates = SnapshotCalendar.of(snapshots_df).dates
    for date_indices in ([1, 3], [0], [2, 4]):
        incremental_table.merge(
            snapshots_df.filter(
                col("snapshot_date").isin([dates[i] for i in date_indices])
            )
        )
    assert_same_rows(incremental_table.read(), full_table.read())
