"""Tests for quality gates with per-table keys and thresholds."""

from __future__ import annotations

import pytest

from playtally import schemas
from playtally.quality.gate import GateLimits, gate_verdicts
from tests.support import time_at, make_catalogue, play_log, sorted_rows, make_table


@pytest.fixture
def tables(spark):
    """Return tables with 20 plays (three incomplete, one duplicate) and one track in two genres."""
    plays = [(1, "1", time_at(seconds=second)) for second in [0, *range(16)]]
    plays += [(1, "N/A", time_at(seconds=second)) for second in range(3)]
    return {
        "users": make_table(spark, schemas.USER_SCHEMA, [(1, "one", time_at())]),
        "tracks": make_catalogue(
            spark, [("1", genre, "Ann", 1000, "50") for genre in ("pop", "rock")]
        ),
        "streams": play_log(spark, plays),
    }


def test_quality_gate_accepts_per_table_keys_and_thresholds(tables):
    def get_failed_checks(limits) -> list[tuple]:
        failures = gate_verdicts(tables, limits).filter("NOT passed")
        return sorted_rows(failures.select("table_name", "rule_name"))

    assert get_failed_checks({}) == [
        ("streams", "invalid_ids"),
        ("tracks", "primary_key"),
    ]
    track_genre_limits = GateLimits(key=("track_id", "track_genre"))
    assert (
        get_failed_checks(
            {"tracks": track_genre_limits, "streams": GateLimits(invalid_ids=0.15)}
        )
        == []
    )
