"""Tests for the data quality report, quality gate, and validation job outputs."""

from __future__ import annotations

import pytest
from playtally.quality import jobs
from playtally.quality.gate import GateLimits, require_gate_passed
from playtally.quality.report import quality_report
from playtally.sources.tables import read_table
from tests.support import assert_same_rows, sorted_rows, make_table


def test_report_counts_invalid_missing_and_duplicate_data(spark):
    # The invalid rows are synthetic test data.
    raw_plays = make_table(
        spark,
        "`User ID` string, track_id string, timestamp string",
        [
            ("1", "10", "2024-06-25 10:00:00"),
            ("1", "10", "2024-06-25 10:00:00"),
            ("-2", "ab12", "2024-02-30 00:00:00"),
            (None, "11", "junk"),
            ("N/A", "11", "junk"),
            ("u3", "1.0", None),
        ],
    )
    report = quality_report({"plays": raw_plays}, time_column="timestamp").drop(
        "table_name"
    )
    assert sorted_rows(report) == [
        ("data_types", "timestamp", None, "string"),
        ("data_types", "track_id", None, "string"),
        ("data_types", "user_id", None, "string"),
        ("duplicate_rows", None, 2, None),
        ("invalid_timestamps", "timestamp", 4, None),
        ("invalid_track_ids", "track_id", 2, None),
        ("invalid_user_ids", "user_id", 4, None),
        ("missing_values", "timestamp", 1, None),
        ("missing_values", "track_id", 0, None),
        ("missing_values", "user_id", 2, None),
    ]


def test_custom_id_pattern_allows_alphanumeric_ids(spark):
    tracks = make_table(spark, "track_id string", [("ab12",), ("a b",)])
    report = quality_report({"tracks": tracks}, id_pattern=r"\A\w+\z")
    assert report.filter("check_name = 'invalid_track_ids'").first().n == 1


def test_union_of_valid_and_quarantined_rows_matches_input(spark, odd_dir, tmp_path):
    quarantined = jobs.quarantine_invalid_plays(spark, odd_dir, str(tmp_path))
    valid = spark.read.parquet(str(tmp_path / "outcome=accepted"))
    combined = valid.unionByName(quarantined).drop("reasons")
    assert_same_rows(combined, read_table(spark, odd_dir, "raw_streams"))


def test_writes_only_rows_from_accepted_files(spark, odd_dir, tmp_path):
    file_results = jobs.strict_listen_time_parse(spark, odd_dir, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "plays"))
    assert {("listen_time", "timestamp_ntz"), ("hour", "int")} <= set(stored.dtypes)
    accepted_files = sorted_rows(
        file_results.filter("accepted").select("source_file", "n_rows")
    )
    assert sorted_rows(stored.groupBy("source_file").count()) == accepted_files
    assert 0 < len(accepted_files) < file_results.count()
