"""Tests for the genre and hourly KPI tables, using small hand-computed cases."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playtally.kpis import dated
from playtally.kpis.genre import (
    exact_genre_kpis,
    genre_kpis,
    genre_kpis_from_counts,
    format_genre_table,
)
from playtally.kpis.hourly import exact_hourly_kpis, hourly_kpis, format_hourly_table
from playtally.operators.cleaning import clean_table
from playtally.sources.tables import read_plays_and_catalogue, read_table
from tests.support import (
    assert_same_rows,
    time_at,
    make_catalogue,
    data_files,
    play_log,
    sorted_rows,
    sample_dir,
    make_table,
)


@pytest.fixture(scope="module")
def tracks(spark):
    rows = [
        ("1", "rock", "Ann", 200_000, "50"),
        ("2", "rock", "Bob", 100_000, "100"),
        ("3", "jazz", "Cy", 300_000, "10"),
        ("3", "pop", "Cy", 300_000, "10"),
        ("4", "pop", "Dee", 120_000, "bad"),
        ("5", "folk", None, 150_000, "40"),
    ]
    return clean_table(make_catalogue(spark, rows))


@pytest.fixture(scope="module")
def plays(spark):
    rows = [
        (1, "2", time_at(hours=10, minutes=5)),
        (1, "1", time_at(hours=10, minutes=10)),
        (2, "1", time_at(days=1, hours=10, minutes=20)),
        (2, "3", time_at(hours=11)),
        (3, "4", time_at(hours=11, minutes=30)),
        (3, "5", time_at(hours=11, minutes=45)),
        (3, "1", None),
    ]
    return clean_table(play_log(spark, rows))


def test_genre_table(plays, tracks):
    assert format_genre_table(genre_kpis(plays, tracks)).collect() == [
        ("jazz", 2, 300_000, 30_000, "3"),
        ("pop", 3, 210_000, 30_000, "3"),
        ("rock", 2**2 + 1, 500_000 / 3, 300_000, "2"),
    ]


def test_hourly_table(plays, tracks):
    assert format_hourly_table(hourly_kpis(plays, tracks)).collect() == [
        (10, 2, "Ann", 2 / 3),
        (11, 2, "Cy", 3 / 4),
    ]


def test_hour_parsing_ignores_utc_offset_and_rejects_invalid_timestamps(spark, tracks):
    def get_hours(listen_time: str) -> list[int]:
        plays = make_table(
            spark,
            "user_id int, track_id string, listen_time string",
            [(1, "1", listen_time)],
        )
        return [row.hour for row in hourly_kpis(plays, tracks).collect()]

    assert get_hours("2024-06-25T17:43:13+02:00") == [17]
    with pytest.raises(PySparkException, match="not a date and time"):
        get_hours("junk")


def test_listen_count_in_plays_mode_counts_rows(plays, tracks):
    kpis = genre_kpis(plays, tracks, listen_count="plays")
    assert sorted_rows(kpis.select("track_genre", "listen_count")) == [
        ("jazz", 1),
        ("pop", 2),
        ("rock", 3),
    ]


def test_ties_break_by_smallest_track_id_without_play_order(plays, tracks):
    kpis = genre_kpis(plays.drop("seq"), tracks, play_order=None)
    assert kpis.filter("track_genre = 'rock'").first().track_id == "1"


def test_genre_without_scores_has_no_top_track(spark, tracks):
    kpis = format_genre_table(
        genre_kpis(play_log(spark, [(1, "4", time_at())]), tracks)
    )
    assert kpis.collect() == [("pop", 1, 120_000, 0, None)]


def test_null_genre_is_excluded_but_still_multiplies_listen_count(spark):
    raw_tracks = make_catalogue(
        spark, [("1", "pop", "Ann", 1, "1"), ("1", None, "Ann", 1, "1")]
    )
    kpis = genre_kpis(play_log(spark, [(1, "1", time_at())]), raw_tracks)
    assert kpis.select("track_genre", "listen_count").collect() == [("pop", 2)]


def test_top_artist_breaks_ties_by_name_and_is_null_when_unmatched(spark, tracks):
    plays = play_log(
        spark,
        [(1, id_, time_at()) for id_ in "2121"] + [(1, "unknown", time_at(hours=1))],
    )
    assert format_hourly_table(hourly_kpis(plays, tracks)).collect() == [
        (0, 1, "Ann", 0.5),
        (1, 1, None, 1),
    ]


def test_listen_count_overflow_is_null_without_affecting_other_kpis(spark, tracks):
    schema = "track_id string, plays bigint, first_played bigint"
    counts = make_table(spark, schema, [("1", 4_000_000_000, 1), ("4", 3, 2)])
    assert format_genre_table(genre_kpis_from_counts(counts, tracks)).collect() == [
        ("pop", 9, 120_000, 0, None),
        ("rock", None, 200_000, 4e14, "1"),
    ]


def test_kpis_are_independent_of_partitioning(spark):
    plays, tracks = read_plays_and_catalogue(spark, sample_dir("sf0.001"))
    for kpi_fn in (genre_kpis, hourly_kpis):
        assert_same_rows(
            kpi_fn(plays.repartition(7), tracks.repartition(3)), kpi_fn(plays, tracks)
        )


def test_exact_kpis_round_half_away_from_zero_and_are_null_on_overflow(spark):
    cases = {
        "half": (1, "100.5", "1.00", "1.01"),
        "just under half": (1, "100.499999999999999999", "1.00", "1.00"),
        "negative half": (-1, "100.5", "-1.00", "-1.01"),
        "huge score": (1, "1e300", "1.00", None),
        "no length": (0, "1e300", "0.00", "0.00"),
        "huge length": (10**18, "bad", None, "0.00"),
        "largest": (10**18 - 1, "100", f"{10**18 - 1}.00", f"{10**18 - 1}.00"),
    }
    tracks = make_catalogue(
        spark, [(name, name, "Ann", *case[:2]) for name, case in cases.items()]
    )
    kpis = exact_genre_kpis(
        play_log(spark, [(1, name, time_at()) for name in cases]), tracks
    )
    assert {row[0]: row[2:4] for row in kpis.collect()} == {
        name: tuple(text and Decimal(text) for text in case[2:])
        for name, case in cases.items()
    }


def test_exact_diversity_rounds_half_up(spark, tracks):
    kpis = exact_hourly_kpis(play_log(spark, [(1, "1", time_at())] * 128), tracks)
    assert kpis.first().track_diversity_index == Decimal("0.007813")


def test_backfill_overwrites_only_requested_date_partitions(spark, tracks, tmp_path):
    plays = play_log(spark, [(1, "1", time_at(days=day)) for day in range(3)])
    dated.backfill_daily_genre_kpis(plays, tracks, str(tmp_path))
    files_before = data_files(tmp_path / "listen_date=2025-03-05")

    corrected_plays = play_log(spark, [(1, "4", time_at()), (1, "4", time_at(days=2))])
    rerun_dates = [date(2025, 3, 3), date(2025, 3, 4)]
    stored = dated.backfill_daily_genre_kpis(
        corrected_plays, tracks, str(tmp_path), rerun_dates
    )
    assert sorted_rows(stored.select(F.day("listen_date"), "track_genre")) == [
        (3, "pop"),
        (5, "rock"),
    ]
    assert data_files(tmp_path / "listen_date=2025-03-05") == files_before


def test_restate_upserts_only_affected_hours_and_is_idempotent(spark, tracks, tmp_path):
    first_delivery = time_at(days=1)
    second_delivery = time_at(days=2)
    plays = play_log(
        spark,
        [
            (1, "1", time_at(hours=1), first_delivery),
            (1, "1", time_at(hours=2), first_delivery),
            (2, "1", time_at(hours=2), second_delivery),
            (1, "2", time_at(hours=3), second_delivery),
        ],
    )
    kpis = dated.DatedHourlyKpis(spark, str(tmp_path))
    kpis.restate(plays, tracks, through=first_delivery)
    for _ in range(2):
        kpis.restate(plays, tracks, through=second_delivery)
        assert sorted_rows(kpis.read(second_delivery.date()).drop("listen_date")) == [
            (1, 1, "Ann", 1.0, "unchanged"),
            (2, 2, "Ann", 0.5, "updated"),
            (3, 1, "Bob", 1.0, "inserted"),
        ]


def test_decimal_listen_count_supports_values_beyond_64_bits(spark):
    counts = make_table(
        spark, "track_id string, plays long, first_played long", [("1", 10**10, 0)]
    )
    tracks = make_catalogue(spark, [("1", "pop", "Ann", 1000, "50")])
    kpis = genre_kpis_from_counts(counts, tracks, listen_count="squared_decimal")
    assert kpis.first().listen_count == 10**20
