"""Streaming jobs produce the same tables regardless of file arrival order or restarts."""

from __future__ import annotations

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from playtally.kpis.tables import build_kpi_tables
from playtally.operators.cleaning import clean_table
from playtally.operators.stacking import stack
from playtally.sinks.files import write_csv
from playtally.sinks.layered import LayeredTable
from playtally.sources.tables import read_catalogue, read_table
from playtally.streaming.kpis import GenreWindows, IncrementalKpis
from playtally.streaming.listeners import ListenerState, ListeningSessions
from playtally.streaming.plays import DistinctPlays, QualityMonitor
from playtally.streaming.trending import TrendingTracks
from tests.support import (
    assert_same_rows,
    time_at,
    make_catalogue,
    data_files,
    write_landing_files,
    play_log,
    sorted_rows,
    sample_dir,
    make_table,
)


def with_failure_before_checkpoint(kind: type) -> type:
    class FailBeforeCheckpointJob(kind):
        def absorb(self, batch, batch_id):
            super().absorb(batch, batch_id)
            raise ConnectionError

    return FailBeforeCheckpointJob


@pytest.mark.parametrize(
    "kind",
    [
        DistinctPlays,
        QualityMonitor,
        ListenerState,
        ListeningSessions,
        GenreWindows,
        TrendingTracks,
    ],
)
def test_out_of_order_batches_with_replay_match_single_batch(
    spark, odd_dir, tmp_path, kind
):
    source_df = read_table(
        spark, odd_dir, "raw_streams" if kind is QualityMonitor else "streams"
    )
    job_kwargs = (
        {"tracks": read_catalogue(spark, odd_dir)} if kind is GenreWindows else {}
    )
    single_batch_job = kind(spark, str(tmp_path / "at-once"), **job_kwargs)
    single_batch_job.absorb(source_df, 0)

    landing_dir = str(tmp_path / "landing")
    state_dir = str(tmp_path / "state")
    for batch_id in range(3):
        source_df.filter(pmod(xxhash64("*"), lit(3)) == batch_id).write.parquet(
            landing_dir, "append"
        )
        if batch_id == 1:
            with pytest.raises(StreamingQueryException, match="ConnectionError"):
                with_failure_before_checkpoint(kind)(
                    spark, state_dir, **job_kwargs
                ).catch_up(landing_dir)
        else:
            kind(spark, state_dir, **job_kwargs).catch_up(landing_dir)
    assert_same_rows(
        kind(spark, state_dir, **job_kwargs).result(), single_batch_job.result()
    )


def test_incremental_kpis_match_batch_kpis_with_current_catalogue(
    spark, odd_dir, tmp_path
):
    plays_df = read_table(spark, odd_dir, "streams")
    tracks_df = read_catalogue(spark, odd_dir)
    landing_dir = tmp_path / "landing"
    make_job = partial(IncrementalKpis, spark, str(tmp_path / "state"))

    write_csv(plays_df.filter("seq >= 900"), str(landing_dir / "monday"))
    make_job(tracks_df.withColumn("track_genre", lit("untagged"))).catch_up(
        str(landing_dir), "csv"
    )
    # Processed files must not be reread, so corrupting them must not affect the result.
    for file in data_files(landing_dir):
        file.write_text("made-up damage")

    write_csv(plays_df.filter("seq < 900"), str(landing_dir / "tuesday"))
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        with_failure_before_checkpoint(IncrementalKpis)(
            spark, str(tmp_path / "state"), tracks_df
        ).catch_up(str(landing_dir), "csv")
    job = make_job(tracks_df)
    job.catch_up(str(landing_dir), "csv")
    expected = build_kpi_tables(clean_table(plays_df), tracks_df)
    assert_same_rows(job.result(), stack(expected, "kpi_table"))


def process_deliveries(spark, job, *deliveries) -> list[tuple]:
    for batch_id, plays in enumerate(deliveries):
        job.absorb(play_log(spark, plays, first_seq=100 * batch_id), batch_id)
    return sorted_rows(job.result())


def test_late_play_merges_sessions_across_week_boundary(spark, tmp_path):
    sunday = time_at(minutes=-45)
    monday = time_at(minutes=45)
    sessions = process_deliveries(
        spark,
        ListeningSessions(spark, str(tmp_path)),
        [
            (1, "a", sunday),
            (1, "a", monday),
            (1, "a", time_at(minutes=75, microseconds=1)),
        ],
        [(1, "a", time_at(minutes=-15))],
        [(1, "a", time_at(minutes=15))],
    )
    assert [
        (session_start, play_count) for _, session_start, _, play_count in sessions
    ] == [
        (sunday, 4),
        (time_at(minutes=75, microseconds=1), 1),
    ]


def test_late_play_is_counted_without_replacing_latest_play(spark, tmp_path):
    listeners = process_deliveries(
        spark,
        ListenerState(spark, str(tmp_path)),
        [(1, "z", time_at(hours=5)), (1, "tie winner", time_at(hours=5))],
        [(1, "late", time_at(hours=1))],
    )
    assert listeners == [(1, 3, time_at(hours=1), time_at(hours=5), "tie winner")]


def test_duplicates_are_dropped_regardless_of_lateness(spark, tmp_path):
    old_play = (1, "a", time_at())
    new_play = (1, "a", time_at(days=400))
    stored_rows = process_deliveries(
        spark,
        DistinctPlays(spark, str(tmp_path)),
        [old_play, old_play],
        [new_play],
        [old_play],
    )
    assert [row[:3] for row in stored_rows] == [old_play, new_play]


def test_monitor_rewrites_file_stats_only_when_source_file_has_new_rows(
    spark, tmp_path
):
    monitor = QualityMonitor(spark, str(tmp_path))

    def process_row(batch_id: int, source_file: str, user_id: str) -> None:
        row = (user_id, "1", "2025-03-03 10:00:00", source_file)
        monitor.absorb(make_table(spark, monitor.input_layout, [row]), batch_id)

    process_row(0, "old.csv", "1")
    first_generation = data_files(tmp_path / "files/generation=0")
    process_row(100, "new.csv", "1")
    assert data_files(tmp_path / "files/generation=0") == first_generation
    process_row(101, "old.csv", "u1")
    assert sorted_rows(monitor.result()) == [
        ("new.csv", 1, 0, 0, 0, 0, False),
        ("old.csv", 2, 1, 0, 0, 1, True),
    ]


def test_late_play_updates_its_hourly_window(spark, tmp_path):
    tracks_df = make_catalogue(
        spark, [("a", "pop", "Ann", 100, "50"), ("b", "pop", "Bob", 400, "bad")]
    )
    job = GenreWindows(spark, str(tmp_path), tracks_df)
    on_time_plays = [(1, "a", time_at()), (2, "a", time_at())]
    late_plays = [(1, "b", time_at(minutes=59))]
    windows = process_deliveries(spark, job, on_time_plays, late_plays)
    assert windows == [(time_at(), "pop", 3, 200, 100)]


def test_late_play_reduces_next_day_gain(spark, tmp_path):
    job = TrendingTracks(spark, str(tmp_path))
    ranking = process_deliveries(
        spark,
        job,
        [(1, "a", time_at()), (1, "b", time_at())],
        [(1, "a", time_at(hours=-1))],
    )
    assert [row[1:] for row in ranking if row[0] == time_at()] == [
        (1, "b", 1, 1),
        (2, "a", 1, 0),
    ]


def test_raw_feed_maps_columns_by_name_and_quarantines_rejects(spark, tmp_path):
    # These files, including the malformed data, are synthetic.
    header = "user_id,track_id,listen_time\n"
    landing_dir = tmp_path / "landing"
    times = ["2025-03-03T01:00:00Z", "2025-03-03 02:00:00+02:00", "2025-03-03", "NA"]
    first_batch = {
        "a.csv": header + "".join(f"1,a,{time}\n" for time in times),
        "e.csv": "user_id\n1\n",
    }
    second_batch = {
        "_b.csv": "Timestamp,Track ID,User ID\n2025-03-03 03:00:00,b,2\n2025-03-03 03:00:00,b,u2\n",
        "old.csv": header + "3,c,2025-03-03 04:00:00\n",
        **dict.fromkeys(["c.csv.tmp", "d.txt"], header + "9,z,2025-03-03 09:00:00\n"),
    }
    job = DistinctPlays(spark, str(tmp_path / "state"))
    job.catch_up(write_landing_files(landing_dir, first_batch), "csv")
    os.utime(f"{write_landing_files(landing_dir, second_batch)}/old.csv", (1e9, 1e9))
    job.catch_up(str(landing_dir), "csv", time_columns=["timestamp"])

    assert [row[2] for row in sorted_rows(job.result())] == [
        time_at(hours=hour) for hour in (1, 2, 3, 4)
    ]
    assert sorted_rows(
        spark.read.parquet(f"{job.state_dir}/rejected_records").select(
            "batch", "problem"
        )
    ) == [
        (0, "invalid_listen_time"),
        (0, "missing_listen_time"),
        (1, "invalid_user_id"),
    ]
    assert (
        spark.read.parquet(f"{job.state_dir}/rejected_files").first().object_key
        == "e.csv"
    )

    monitor = QualityMonitor(spark, str(tmp_path / "monitor"))
    monitor.catch_up(str(landing_dir), "csv")
    assert sorted_rows(monitor.result())[0] == ("a.csv", 4, 0, 4, 2, 4, True)


@pytest.mark.parametrize(
    "kind", [IncrementalKpis, ListenerState, ListeningSessions, TrendingTracks]
)
def test_small_batch_on_large_state_has_bounded_write_amplification(
    spark, tmp_path, kind
):
    data_dir = sample_dir("sf0.01")
    job = kind(
        spark,
        str(tmp_path),
        *([read_catalogue(spark, data_dir)] * (kind is IncrementalKpis)),
    )
    job.absorb(read_table(spark, data_dir, "streams"), 0)
    existing_files = data_files(tmp_path)
    job.absorb(
        play_log(
            spark,
            [
                (user_id, str(user_id), time_at(days=24, hours=12))
                for user_id in range(50)
            ],
        ),
        1,
    )
    new_files = (
        file
        for file in data_files(tmp_path) - existing_files
        if "_merge" not in file.parts
    )
    assert 50 <= sum(pq.read_metadata(file).num_rows for file in new_files) <= 8 * 50


def test_compaction_preserves_sums_and_skips_large_layer(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = LayeredTable(
        spark, str(tmp_path), "id long, n long", sum_by_id, max_layers=3
    )
    assert table.read().isEmpty()
    table.add(0, spark.range(1000).selectExpr("id", "1L AS n"))
    large_layer_files = data_files(tmp_path)
    for version in (1, 2, 3, 3, 4, 5, 2, 6):
        table.add(version, spark.range(2, numPartitions=1).selectExpr("id", "1L AS n"))
    assert sorted_rows(table.read().filter("id < 3")) == [(0, 7), (1, 7), (2, 1)]
    assert (
        large_layer_files <= data_files(tmp_path)
        and len(list(tmp_path.glob("layer-*"))) <= 5
    )
