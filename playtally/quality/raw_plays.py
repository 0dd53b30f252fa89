"""Data quality checks on raw partner plays, before their string fields are cast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    hour,
    lit,
    when,
)

from playtally.functions.missing import is_missing_text, null_if_missing
from playtally.functions.parsing import (
    TEXT_TYPES,
    is_valid_id,
    narrowest_type,
    try_parse_timestamp_ntz,
)
from playtally.operators.joins import lookup_join
from playtally.scratch import materialize
from playtally.sinks.files import write_with_quarantine


def play_error_conditions() -> dict[str, Column]:
    """Map each error name to a condition that is true when a raw play fails that check."""
    return {
        "invalid_user_id": ~is_valid_id(col("user_id")),
        "invalid_track_id": ~is_valid_id(col("track_id")),
        "invalid_timestamp": try_parse_timestamp_ntz(col("listen_time")).isNull(),
    }


def quarantine(
    rows: DataFrame, error_conditions: dict[str, Column], path: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the valid and rejected rows, listing failed checks in ``reasons``."""
    reasons = concat_ws(
        ",", *(when(cond, name) for name, cond in error_conditions.items())
    )
    valid_df, rejected_df = write_with_quarantine(
        rows.withColumn("reasons", reasons), col("reasons") != "", path
    )
    return valid_df.drop("reasons"), rejected_df


def check_listen_times(raw_plays: DataFrame) -> DataFrame:
    """Count missing and invalid timestamps per file. A file is ``accepted`` if none is invalid."""
    is_missing = col("missing")
    parsed_time = col("time")
    n_invalid = count_if(~is_missing & parsed_time.isNull())
    raw_time = col("listen_time")
    return (
        raw_plays.withColumns(
            {
                "missing": is_missing_text(raw_time),
                "time": try_parse_timestamp_ntz(raw_time),
            }
        )
        .groupBy("source_file")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_missing).alias("n_missing"),
            n_invalid.alias("n_bad"),
            (n_invalid == 0).alias("accepted"),
            when(n_invalid == 0, F.min(parsed_time)).alias("first_time"),
            when(n_invalid == 0, F.max(parsed_time)).alias("last_time"),
        )
    )


def plays_of_accepted_files(
    raw_plays: DataFrame, check_results: DataFrame
) -> DataFrame:
    """Return rows from files accepted by :func:`check_listen_times`, with parsed time and hour."""
    rejected_files = check_results.filter("NOT accepted").select("source_file")
    return (
        lookup_join(raw_plays, rejected_files, "source_file", "left_anti")
        .withColumn("listen_time", try_parse_timestamp_ntz(col("listen_time")))
        .select(*raw_plays.columns, hour("listen_time").alias("hour"))
    )


def infer_column_types(raw_plays: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type of each string column, per source file and across all files."""
    value = col("value")
    file_stats = materialize(
        raw_plays.unpivot("source_file", list(columns), "column_name", "value")
        .withColumn("value", null_if_missing(value))
        .groupBy("source_file", "column_name")
        .agg(
            count(value).alias("n_values"),
            count_if(value.isNull()).alias("n_missing"),
            F.max(narrowest_type(value)).alias("file_width"),
        ),
        "column-types",
    )
    column_stats = file_stats.groupBy("column_name").agg(
        F.max("file_width").alias("overall_width")
    )
    type_names = lit(list(TEXT_TYPES))
    # Safe to broadcast: ``column_stats`` has one row per entry in ``columns``.
    return file_stats.join(broadcast(column_stats), "column_name").select(
        "source_file",
        "column_name",
        "n_values",
        "n_missing",
        type_names[col("file_width")].alias("inferred_type"),
        type_names[col("overall_width")].alias("overall_type"),
    )
