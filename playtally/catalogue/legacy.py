"""Support for the legacy catalogue schema, which lacks the columns required by the KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from playtally.operators.joins import lookup_join
from playtally.operators.stacking import stack

_BIGINT_LIMIT = 2.0**63


def to_current_schema(legacy: DataFrame) -> DataFrame:
    """Convert legacy rows to the current column names and units. Popularity is not available."""
    duration_ms = F.round(col("duration") * 1000)
    in_range = (duration_ms >= -_BIGINT_LIMIT) & (duration_ms < _BIGINT_LIMIT)
    return legacy.select(
        col("track_id").cast("string"),
        "title",
        col("genre").alias("track_genre"),
        col("artist").alias("artists"),
        when(in_range, duration_ms.try_cast("bigint")).alias("duration_ms"),
    )


def union_legacy_catalogue(tracks: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union both catalogues, tagging each row with its ``origin`` and an ``in_both`` id flag."""
    legacy = to_current_schema(legacy)
    return stack(
        {
            "current": _flag_in_both(tracks, legacy),
            "legacy": _flag_in_both(legacy, tracks),
        },
        "origin",
    )


def _flag_in_both(rows: DataFrame, other: DataFrame) -> DataFrame:
    other_ids = other.select("track_id").distinct().withColumn("in_both", lit(True))
    joined = lookup_join(rows, other_ids, "track_id", "left")
    return joined.withColumn("in_both", col("in_both").isNotNull())
