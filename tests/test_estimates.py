"""Tests that sketch estimates stay within 5% relative error or an absolute error of 2."""

from __future__ import annotations

from itertools import combinations

from playtally.estimates import audiences, jobs
from tests.support import (
    assert_same_rows,
    make_catalogue,
    query_rows,
    sorted_rows,
    sample_dir,
)


def is_within_tolerance(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_hourly_estimates_are_within_tolerance(spark, data_dir):
    exact = query_rows(
        """SELECT hour(listen_time), count(*), count(DISTINCT user_id), count(DISTINCT track_id)
        FROM plays LEFT JOIN catalogue USING (track_id) GROUP BY 1""",
        data_dir,
    )
    estimated = sorted_rows(jobs.approx_hourly_kpis(spark, data_dir))
    for (hour, row_count, listeners, tracks, diversity), expected in zip(
        estimated, exact, strict=True
    ):
        assert (hour, row_count) == expected[:2]
        assert is_within_tolerance(listeners, expected[2]) and is_within_tolerance(
            tracks, expected[3]
        )
        assert diversity == min(tracks / row_count, 1)


def test_daily_weekly_and_monthly_reach_is_within_tolerance(spark, data_dir):
    exact = query_rows(
        """SELECT track_genre, grain, date_trunc(grain, listen_time)::DATE, count(*),
            count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM plays)
        JOIN genres USING (track_id) GROUP BY 1, 2, 3""",
        data_dir,
    )
    estimated = sorted_rows(jobs.approx_genre_reach_rollup(spark, data_dir))
    for row, expected in zip(estimated, exact, strict=True):
        assert row[:4] == expected[:4] and is_within_tolerance(row[4], expected[4])


def test_reach_can_be_recomputed_from_stored_sketches(spark, tmp_path):
    reach = jobs.approx_genre_reach_rollup(spark, sample_dir("sf0.001"), str(tmp_path))
    sketches = spark.read.parquet(str(tmp_path))
    assert_same_rows(audiences.reach_rollup(sketches), reach)
    (max_sketch_bytes,) = sketches.selectExpr("max(length(audience))").first()
    assert max_sketch_bytes < 2 ** (audiences.LG_REGISTERS + 1)


def test_high_cardinality_estimates_are_within_tolerance(spark):
    # Rock has user ids in [0, 300,000) and pop has those in [200,000, 500,000).
    plays = spark.range(600_000).selectExpr(
        "id AS seq",
        "if(id < 300000, id, id - 100000) AS user_id",
        "if(id < 300000, 'rock', 'pop') AS track_id",
        "timestamp_ntz'2025-03-03' AS listen_time",
    )
    tracks = make_catalogue(
        spark, [(genre, genre, "Ann", 1000, "50") for genre in ("rock", "pop")]
    )
    overlap = audiences.genre_audience_overlap(plays, tracks).first()
    assert is_within_tolerance(
        overlap.either_listeners, 500_000
    ) and is_within_tolerance(overlap.shared_listeners, 100_000, 500_000)
    assert is_within_tolerance(
        audiences.approx_hourly_kpis(plays, tracks).first().unique_listeners, 500_000
    )
    reach = audiences.reach_rollup(audiences.daily_genre_audiences(plays, tracks))
    assert [is_within_tolerance(row.listeners, 300_000) for row in reach.collect()] == [
        True
    ] * 6


def test_pairwise_genre_overlap_is_within_tolerance(spark, data_dir):
    audience_sql = "SELECT track_genre, list(user_id) FROM plays JOIN genres USING (track_id) GROUP BY 1"
    audience = {
        genre: set(users) for genre, users in query_rows(audience_sql, data_dir)
    }
    estimated = sorted_rows(jobs.approx_genre_audience_overlap(spark, data_dir))
    assert [row[:2] for row in estimated] == list(combinations(sorted(audience), 2))
    for a, b, approx_union, approx_intersection, overlap in estimated:
        exact_union = len(audience[a] | audience[b])
        assert is_within_tolerance(approx_union, exact_union) and is_within_tolerance(
            approx_intersection, len(audience[a] & audience[b]), exact_union
        )
        assert (
            0 <= approx_intersection <= approx_union
            and overlap == approx_intersection / approx_union
        )
