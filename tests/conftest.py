"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from playtally.concurrency import run_concurrently
from playtally.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import assert_same_rows, run_sql, sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "playtally-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # DST starts in this time zone during the sample period; results must be unaffected.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark configuration for one test, and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def assert_matches_sql(spark, odd_dir, empty_dir):
    """Check a job against a reference SQL file on all three datasets, concurrently for speed."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sessions = {
        sample_dir("sf0.01"): spark,
        odd_dir: no_broadcast_session,
        empty_dir: spark,
    }

    def check_dataset(job, sql_path: Path, input_dir: str) -> None:
        expected = run_sql(sql_path.read_text(encoding="utf-8"), input_dir)
        assert_same_rows(job(sessions[input_dir], input_dir), expected)

    return lambda job, sql_path: run_concurrently(
        spark, {path: partial(check_dataset, job, sql_path, path) for path in sessions}
    )


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    """Provide each dataset. The edge-case one disables broadcasts to exercise large-table joins."""
    if request.param == "sample":
        return sample_dir("sf0.01")
    if request.param == "odd":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(f"{request.param}_dir")
