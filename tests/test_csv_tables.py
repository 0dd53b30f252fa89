"""Tests for writing and reading CSV tables with a header row."""

from __future__ import annotations

import csv
from datetime import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from playtally.sinks.files import write_csv
from playtally.sources.csv_tables import read_csv
from tests.support import sorted_rows, make_table

texts = st.none() | st.text('ab é,"\\\r\n\t#\0', max_size=6)
rows = st.tuples(
    texts,
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.datetimes(),
    texts,
)


@given(st.lists(rows, max_size=40))
@example([("", 1, datetime(2025, 3, 9, 2, 30, 0, 1), "x\r"), (None, None, None, None)])
@example([('"\0', None, None, '\0""')])
@settings(max_examples=12, deadline=None, database=None)
def test_round_trip_preserves_values(spark, tmp_path_factory, values):
    output_dir = tmp_path_factory.mktemp("csv")
    df = make_table(
        spark, "a string, n bigint, t timestamp_ntz, z string", values
    ).coalesce(1)
    assert sorted_rows(write_csv(df, str(output_dir))) == sorted_rows(df)

    (csv_path,) = output_dir.glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        stdlib_rows = [(row["a"], row["z"]) for row in csv.DictReader(csv_file)]
    assert stdlib_rows == [(a or "", z or "") for a, _, _, z in values]


def test_read_csv_nulls_missing_tokens_and_optionally_infers_types(spark, tmp_path):
    body = 'id,Score.1,note,none\r\n007,1.5,"x ""y"", z",NA\r\nN/A,2,42d,\r\n'
    (tmp_path / "a.csv").write_bytes(body.encode())
    assert sorted_rows(read_csv(spark, str(tmp_path))) == [
        ("007", "1.5", 'x "y", z', None),
        (None, "2", "42d", None),
    ]
    typed = read_csv(spark, str(tmp_path), infer_types=True)
    assert [dtype for _, dtype in typed.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert sorted_rows(typed)[0] == (7, 1.5, 'x "y", z', None)


def test_read_csv_raises_on_mismatched_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("user_id,track_id\n1,2\n")
    (tmp_path / "b.csv").write_text("track_id,user_id\n2,1\n")
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path)).collect()
