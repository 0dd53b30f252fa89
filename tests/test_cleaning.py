"""Tests for table cleaning and string parsing."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from playtally.functions import parsing
from playtally.functions.missing import MISSING_TOKENS
from playtally.operators.cleaning import clean_table, drop_incomplete
from tests.support import sorted_rows, make_table


def parse_texts(spark, parser, texts) -> dict:
    df = make_table(spark, "text string", [(text,) for text in texts])
    return dict(sorted_rows(df.select("text", parser(col("text")))))


def test_column_names_are_lowercased_not_trimmed_and_allow_dots(spark):
    raw = make_table(
        spark, "`User ID` int, `Track.Name` string, ` a``b` double", [(1, "x", 1.0)]
    )
    cleaned = clean_table(raw)
    assert cleaned.columns == ["user_id", "track.name", "_a`b"]
    assert cleaned.count() == 1


def test_cleaning_drops_nulls_nans_and_missing_tokens_but_keeps_duplicates(spark):
    valid_rows = [(" ", 1.0), (" NA", 1.0), ("bad", 1.0), ("bad", 1.0), ("na", 1.0)]
    incomplete_rows = [(None, 1.0), ("a", None), ("a", float("nan"))]
    token_rows = [(token, 1.0) for token in MISSING_TOKENS]
    raw = make_table(
        spark, "text string, number double", valid_rows + incomplete_rows + token_rows
    )
    assert (
        sorted_rows(clean_table(raw))
        == sorted_rows(clean_table(clean_table(raw)))
        == valid_rows
    )
    assert sorted_rows(drop_incomplete(raw)) == sorted(valid_rows + token_rows)


def test_to_number_parses_valid_strings_and_nulls_invalid_ones(spark):
    numbers = {
        "42": 42,
        " 42 ": 42,
        "+4.2e1": 42,
        "-1": -1,
        ".5": 0.5,
        "5.": 5,
        "007": 7,
    }
    invalid = [
        "",
        "bad",
        "NaN",
        "Infinity",
        "1e999",
        "42d",
        "42f",
        "42%",
        "4,2",
        "0x1p3",
        "42\n",
        ".",
    ]
    assert parse_texts(
        spark, parsing.to_number, [*numbers, *invalid]
    ) == numbers | dict.fromkeys(invalid)


def test_is_valid_id_accepts_unicode_numerals(spark):
    valid = ["7", "007", "½", "²", "٣"]
    invalid = [None, "", "-1", "1.0", " 1", "1\n", "u1", "四"]
    results = parse_texts(spark, parsing.is_valid_id, valid + invalid)
    assert results == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_parses_timestamps_without_timezone_conversion(spark):
    timestamps = {
        "2024-06-25T17:43:13+02:00": datetime(2024, 6, 25, 17, 43, 13),
        "2024-06-25 17:43:13.25Z": datetime(2024, 6, 25, 17, 43, 13, 250_000),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        "junk",
        "2024-02-30 00:00:00",
        "2024-06-25",
        "2024-06-25 24:00:00",
        "2024-6-5 1:2:3",
    ]
    assert parse_texts(
        spark, parsing.try_parse_timestamp_ntz, [*timestamps, *invalid]
    ) == timestamps | dict.fromkeys(invalid)


def test_parses_timestamps_with_custom_format(spark):
    def parse_day_first(column):
        return parsing.try_parse_timestamp_ntz(column, "dd/MM/yyyy HH:mm")

    timestamps = {
        "09/03/2025 02:30": datetime(2025, 3, 9, 2, 30),
        "30/02/2025 10:00": None,
        "x": None,
    }
    assert parse_texts(spark, parse_day_first, timestamps) == timestamps


def test_strict_parsing_raises_on_malformed_input_but_allows_null(spark):
    assert parse_texts(spark, parsing.parse_timestamp_ntz, [None]) == {None: None}
    with pytest.raises(PySparkException, match="not a date and time: junk"):
        make_table(spark, "t string", [("junk",)]).select(
            parsing.parse_timestamp_ntz(col("t"))
        ).collect()
