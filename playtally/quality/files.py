"""Checks on landing files, given as a table of ``object_key``, ``modified_at`` and ``body``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    min_by,
    octet_length,
    sha2,
    size,
    struct,
    unhex,
)

from playtally.functions import csv_text
from playtally.operators.joins import lookup_join
from playtally.schemas import REQUIRED_PLAY_COLUMNS
from playtally.scratch import materialize
from playtally.sources.landing import missing_header_names


def _csv_files(files: DataFrame) -> DataFrame:
    return files.filter(col("object_key").endswith(".csv"))


def audit_headers(files: DataFrame) -> DataFrame:
    """Return each CSV file's normalised header, flagging duplicate or missing columns."""
    names = col("names")
    has_collision = csv_text.has_duplicates(names)
    missing_cols = missing_header_names(names, REQUIRED_PLAY_COLUMNS)
    return (
        _csv_files(files)
        .select("object_key", csv_text.first_record(col("body")).alias("record"))
        .select("object_key", csv_text.header_names(col("record")).alias("names"))
        .select(
            "object_key",
            array_join(names, ",").alias("header"),
            size(names).alias("n_columns"),
            has_collision.alias("has_collision"),
            array_join(missing_cols, ",").alias("missing_columns"),
            (~has_collision & (size(missing_cols) == 0)).alias("usable"),
        )
    )


def resent_files(files: DataFrame) -> DataFrame:
    """Return non-empty CSV files that duplicate an earlier file's content, with the original's key.

    File bodies are read once and hashed with SHA-256, so they are never shuffled.
    """
    digests_df = materialize(
        _csv_files(files)
        .filter(col("body") != "")
        .select(
            "object_key",
            "modified_at",
            unhex(sha2("body", 256)).alias("digest"),
            octet_length("body").cast("bigint").alias("body_bytes"),
        ),
        "digests",
    )
    duplicates_df = (
        digests_df.groupBy("digest")
        .agg(
            min_by("object_key", struct("modified_at", "object_key")).alias(
                "original_key"
            ),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        lookup_join(digests_df, duplicates_df, "digest")
        .filter("object_key != original_key")
        .select("object_key", "original_key", "body_bytes", "copies")
    )
