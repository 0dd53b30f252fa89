"""Fixtures for a synthetic play log that spans many tasks and for capturing write plans."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from playtally.operators import skew
from tests.support import time_at, make_catalogue, play_log


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100, raising=False)


@pytest.fixture
def log(spark):
    """Return 2,000 plays: 500 listeners each play four of 100 tracks in a row, a minute apart."""
    user_steps = [(user, step) for user in range(500) for step in range(4)]
    return play_log(
        spark,
        [(user, str((user + n) % 100), time_at(minutes=n)) for user, n in user_steps],
    )


@pytest.fixture
def tracks(spark):
    """Return a catalogue of folk (0-49) and rock (50-99) tracks, with one artist per genre."""
    genres = enumerate(["folk"] * 50 + ["rock"] * 50)
    return make_catalogue(
        spark, [(str(n), genre, f"{genre} band", 1000, "1") for n, genre in genres]
    )


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each Parquet write in the test, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args, **options):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_parquet(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
