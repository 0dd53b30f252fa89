"""Test reports against small, hand-calculated examples, including ties and boundary cases."""

from __future__ import annotations

import pytest

from playtally import schemas
from playtally.audience import activity
from playtally.audience.profiles import listener_profiles
from playtally.audience.sessions import listening_sessions
from playtally.catalogue import spellings
from playtally.charts import artists, genres
from playtally.charts.tracks import top_tracks_per_genre, weekly_track_chart
from playtally.flows import attention
from playtally.flows.transitions import next_track_suggestions
from playtally.kpis import loads, reconciliation
from playtally.quality import files, timeliness
from playtally.quality.accounts import listener_integrity_audit
from playtally.sinks.files import write_csv
from playtally.sources.csv_tables import compare_types, read_csv
from tests.support import time_at, make_catalogue, play_log, sorted_rows, make_table

GENRE_LOADS_SCHEMA = (
    "row_id long, loaded_at timestamp_ntz, track_genre string, "
    "listen_count long, avg_track_duration double, popularity_index double"
)
HOURLY_LOADS_SCHEMA = (
    "row_id long, loaded_at timestamp_ntz, hour long, "
    "unique_listeners long, track_diversity_index double"
)


def date_at(day_offset: int):
    return time_at(days=day_offset).date()


@pytest.fixture(scope="module")
def tracks(spark):
    return make_catalogue(
        spark,
        [
            ("1", "pop", "Ann;Bob", 100_000, "50"),
            ("1", "rock", "Ann;Bob", 100_000, "50"),
            ("2", "pop", "Bob", 20_000, "10"),
            ("3", "Pop ", "Cy", 60_000, "bad"),
        ],
    )


@pytest.fixture(scope="module")
def plays(spark):
    """Return two plays of track 1, a duplicated play of track 2, and a play of an unknown track."""
    early_time = time_at(minutes=5)
    late_time = time_at(hours=1)
    return play_log(
        spark,
        [
            (1, "1", time_at()),
            (2, "1", time_at()),
            (1, "2", early_time),
            (1, "2", early_time),
            (1, "x", late_time),
        ],
    )


def test_track_contributions_sum_to_genre_totals(plays, tracks):
    assert sorted_rows(reconciliation.genre_kpi_contributions(plays, tracks)) == [
        ("pop", "1", 2, 50_000, 8, 8 / 12, 100_000),
        ("pop", "2", 2, 2_000, 4, 4 / 12, 4_000),
        ("rock", "1", 2, 50_000, 8, 1, 100_000),
    ]


def test_finds_recoverable_track_ids(spark, tracks):
    track_ids = ["1", "001", "001", " 2 ", "track:3", "2.0", "2.5", "009", "-1"]
    recoverable_df = spellings.recoverable_track_ids(
        play_log(spark, [(1, track_id, time_at()) for track_id in track_ids]), tracks
    )
    assert sorted_rows(recoverable_df) == [
        (" 2 ", "2", 1),
        ("001", "1", 2),
        ("2.0", "2", 1),
        ("track:3", "3", 1),
    ]


def test_genre_variants_map_to_canonical_spelling_with_tie_break(spark, plays, tracks):
    catalogue_df = tracks.union(make_catalogue(spark, [("4", "ROCK", "Dee", 1, "1")]))
    variants_df = spellings.genre_spelling_variants(plays, catalogue_df)
    assert sorted_rows(variants_df) == [("Pop ", "pop", 1, 0), ("rock", "ROCK", 1, 2)]


def test_reports_type_changes_after_csv_round_trip(spark, tmp_path):
    source_df = make_table(
        spark,
        "id string, score string, name string",
        [("007", "1.5", "NA"), ("8", "2", "x")],
    )
    write_csv(source_df, str(tmp_path))
    assert sorted_rows(
        compare_types(source_df, read_csv(spark, str(tmp_path), infer_types=True))
    ) == [
        ("id", "string", "bigint", 2),
        ("name", "string", "string", 1),
        ("score", "string", "double", 2),
    ]


def test_reconciliation_accounts_for_every_input_row(spark, plays, tracks):
    plays_df = plays.union(
        play_log(spark, [(None, "1", time_at()), (1, "4", time_at())], first_seq=9)
    )
    catalogue_df = tracks.union(make_catalogue(spark, [("4", None, "Dee", 1, "1")]))
    assert sorted_rows(
        reconciliation.reconcile_play_counts(plays_df, catalogue_df)
    ) == [(date_at(0), 7, 1, 4, 1, 1, 6, 8)]


def test_reports_listen_count_inflation_per_genre(plays, tracks):
    assert sorted_rows(reconciliation.listen_count_inflation(plays, tracks)) == [
        ("pop", 12, 4, 4, 3, 4.0, 1, 1),
        ("rock", 8, 2, 2, 2, 4.0, 2, 2),
    ]


def test_top_tracks_breaks_ties_by_smallest_id(plays, tracks):
    chart_df = top_tracks_per_genre(plays, tracks, k=1)
    assert sorted_rows(chart_df) == [
        ("pop", 1, "1", 2, 2, 0.5),
        ("rock", 1, "1", 2, 2, 1.0),
    ]


def test_multi_artist_play_counts_once_per_artist(plays, tracks):
    hourly_df = artists.top_artists_per_hour(plays, tracks)
    assert sorted_rows(hourly_df) == [(0, 1, "Bob", 4, 1.0), (0, 2, "Ann", 2, 0.5)]
    assert sorted_rows(artists.artist_kpis(plays, tracks)) == [
        ("Ann", 2, 2, 1, 100_000, "1"),
        ("Bob", 4, 2, 2, 60_000, "1"),
    ]


def test_concentration_half_of_plays_threshold_is_inclusive(plays, tracks):
    assert sorted_rows(genres.genre_play_concentration(plays, tracks)) == [
        ("pop", 4, 2, 0.5, 0.5, 2.0, 1),
        ("rock", 2, 1, 0.5, 1.0, 1.0, 1),
    ]


def test_cube_counts_multi_genre_play_once_in_grand_total(plays, tracks):
    totals_df = genres.genre_hour_cube(plays, tracks).filter(
        "weekday IS NULL AND hour IS NULL"
    )
    assert sorted_rows(totals_df.drop("weekday", "hour")) == [
        ("pop", 4, 2),
        ("rock", 2, 2),
        (None, 4, 2),
    ]


def test_previous_rank_is_null_after_week_off_chart(spark):
    times = [time_at(microseconds=-1), time_at(), time_at(days=14)]
    chart_df = weekly_track_chart(play_log(spark, [(1, "a", time) for time in times]))
    assert sorted_rows(
        chart_df.select("week_start", "previous_rank", "weeks_on_chart")
    ) == [
        (date_at(-7), None, 1),
        (date_at(0), 1, 2),
        (date_at(14), None, 3),
    ]


def test_weekly_rolling_window_spans_seven_days(spark):
    plays_df = play_log(
        spark,
        [(1, "a", time_at()), (2, "a", time_at(days=6)), (2, "a", time_at(days=7))],
    )
    assert sorted_rows(activity.rolling_active_listeners(plays_df)) == [
        (date_at(0), 1, 1, 1, 1, 1.0),
        (date_at(6), 1, 2, 2, 1, 0.5),
        (date_at(7), 1, 1, 2, 0, 0.5),
    ]


def test_play_at_signup_time_is_not_flagged_as_before_signup(spark, plays):
    user_rows = [(1, "one", time_at(hours=1)), (3, "three", time_at(days=6))]
    users_df = make_table(spark, schemas.USER_SCHEMA, user_rows)
    assert sorted_rows(activity.signup_cohort_retention(plays, users_df)) == [
        (date_at(0), 0, 2, 1, 0.5)
    ]
    assert sorted_rows(
        listener_integrity_audit(plays, users_df).drop("first_play", "created_at")
    ) == [
        (1, "played_before_signup", 4, 3),
        (2, "unknown_user", 1, 0),
        (3, "never_played", 0, 0),
    ]


def test_builds_profiles_for_known_and_unknown_listeners(spark, plays, tracks):
    users_df = make_table(spark, schemas.USER_SCHEMA, [(1, "one", time_at())])
    assert sorted_rows(listener_profiles(plays, tracks, users_df)) == [
        (1, "one", 4, 1, 0.75, 0, time_at(hours=1), "pop"),
        (2, None, 1, 1, 1.0, 0, time_at(), "pop"),
    ]


def test_gap_of_exactly_30_minutes_does_not_split_session(spark, tracks):
    last_play_time = time_at(minutes=60, microseconds=1)
    plays_df = play_log(
        spark,
        [(1, "1", time_at()), (1, "2", time_at(minutes=30)), (1, "x", last_play_time)],
    )
    assert sorted_rows(listening_sessions(plays_df, tracks)) == [
        (1, 1, time_at(), time_at(minutes=30), 2, 2, "pop"),
        (1, 2, last_play_time, last_play_time, 1, 1, None),
    ]
    assert sorted_rows(next_track_suggestions(plays_df)) == [("1", 1, "2", 1, 1)]


def test_computes_skip_rates_and_repeat_play_runs(spark, tracks):
    start_offsets = [("1", 0), ("1", 29), ("1", 59), ("2", 159), ("x", 179)]
    plays_df = play_log(
        spark,
        [(1, track_id, time_at(seconds=offset)) for track_id, offset in start_offsets],
    )
    assert sorted_rows(attention.track_skip_rates(plays_df, tracks)) == [
        ("1", 3, 1, 1 / 3, pytest.approx(0.53)),
        ("2", 1, 0, 0, 1),
    ]
    assert sorted_rows(attention.repeat_play_runs(plays_df, min_plays=3)) == [
        (1, "1", time_at(), time_at(seconds=59), 3)
    ]


def test_computes_late_delivery_profile(spark):
    delivery_times = [time_at(seconds=-1), time_at(seconds=60), time_at(days=1)]
    plays_df = play_log(
        spark, [(1, "a", time_at(), delivered_at) for delivered_at in delivery_times]
    )
    assert sorted_rows(timeliness.late_delivery_profile(plays_df)) == [
        (date_at(0), 3, 1, 1, 60, 86_400, 86_400)
    ]


def test_exactly_twice_baseline_volume_is_not_anomalous(spark):
    volumes = [1, 1, 1, 1, 2, 3, 0, 1]
    plays_df = play_log(
        spark,
        [
            (1, "a", time_at(days=day))
            for day, count in enumerate(volumes)
            for _ in range(count)
        ],
    )
    statuses = [
        row[-1] for row in sorted_rows(timeliness.hourly_volume_anomalies(plays_df))
    ]
    assert statuses == ["no_baseline"] * 4 + ["normal", "spike", "drop", "normal"]


def test_resent_files_selects_original_by_earliest_time_then_smallest_key(spark):
    object_rows = [
        ("a.csv", time_at(days=1), "x"),
        ("b.csv", time_at(), "x"),
        ("c.csv", time_at(), "x"),
        ("d.txt", time_at(), "x"),
    ]
    objects_df = make_table(
        spark, "object_key string, modified_at timestamp_ntz, body string", object_rows
    )
    assert sorted_rows(files.resent_files(objects_df)) == [
        ("a.csv", "b.csv", 1, 3),
        ("c.csv", "b.csv", 1, 3),
    ]


def test_audit_flags_missed_partial_and_repeated_loads(spark):
    first_load_at = time_at(hours=2)
    partial_load_at = time_at(days=2, hours=2)
    repeated_load_at = time_at(days=3, hours=2)
    genre_rows = [
        (0, time, None, 1, 1.0, 1.0)
        for time in (first_load_at, partial_load_at, repeated_load_at, repeated_load_at)
    ]
    hourly_rows = [(0, time, 0, 1, 1.0) for time in (first_load_at, repeated_load_at)]
    plays_df = play_log(
        spark,
        [
            (1, "a", time_at(), time)
            for time in (
                time_at(days=-9),
                time_at(hours=1),
                first_load_at,
                time_at(days=1),
            )
        ],
    )
    audit_df = loads.audit_loads(
        make_table(spark, GENRE_LOADS_SCHEMA, genre_rows),
        make_table(spark, HOURLY_LOADS_SCHEMA, hourly_rows),
        plays_df,
    )
    assert sorted_rows(audit_df) == [
        (date_at(0), 1, 1, 0, "ok", first_load_at, 0),
        (date_at(1), 0, 0, 0, "missed", first_load_at, 1),
        (date_at(2), 1, 0, 0, "partial", first_load_at, 2),
        (date_at(3), 1, 1, 1, "repeated", repeated_load_at, 0),
    ]


def test_drift_flags_only_changes_not_explained_by_new_plays(spark, tracks):
    loaded_at = time_at(days=1)
    genre_rows = [
        (1, loaded_at, "pop", 9, 9.0, 9.0),
        (2, loaded_at, "pop", 1, 20_500.0, float("nan")),
        (3, time_at(), "jazz", 1, 1.0, 1.0),
    ]
    previous_loads = make_table(spark, GENRE_LOADS_SCHEMA, genre_rows), make_table(
        spark, HOURLY_LOADS_SCHEMA, [(1, loaded_at, 5, 1, 1.0)]
    )
    plays_df = play_log(
        spark, [(1, "2", time_at(), time_at()), (2, "2", time_at(), loaded_at)]
    )
    assert sorted_rows(
        loads.detect_load_drift(*previous_loads, plays_df, tracks).filter(
            "figure NOT LIKE 'track%'"
        )
    ) == [
        ("avg_track_duration", "pop", 20_500, 20_000, 20_000, "drift"),
        ("listen_count", "pop", 1, 1, 4, "explained"),
        ("popularity_index", "pop", None, 2_000, 4_000, "new"),
        ("unique_listeners", "0", None, 1, 2, "new"),
        ("unique_listeners", "5", 1, None, None, "gone"),
    ]
    assert (
        loads.detect_load_drift(*previous_loads, plays_df, tracks, tolerance=0.03)
        .filter("status = 'drift'")
        .isEmpty()
    )
