"""Source table schemas and the columns required to compute the KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

USER_SCHEMA = "user_id bigint, username string, created_at timestamp_ntz"
PLAY_SCHEMA = (
    "seq bigint, user_id bigint, track_id string, "
    "listen_time timestamp_ntz, delivered_at timestamp_ntz"
)
RAW_PLAY_SCHEMA = (
    "user_id string, track_id string, listen_time string, source_file string"
)

# Deduplication key: rows that match on these columns are redeliveries of the same play.
PLAY_KEY = ("user_id", "track_id", "listen_time")
PLAY_KEY_SCHEMA = "user_id bigint, track_id string, listen_time timestamp_ntz"

# The log populates these columns on every row, so they are never null.
LOG_METADATA_COLUMNS = ("seq", "delivered_at")

TRACK_SCHEMA = (
    "track_id string, title string, track_genre string, artists string, "
    "duration_ms bigint, popularity string"
)
TRACK_COLUMNS = (
    "track_id",
    "title",
    "track_genre",
    "artists",
    "duration_ms",
    "popularity",
)

REQUIRED_USER_COLUMNS = ("user_id",)
REQUIRED_TRACK_COLUMNS = (
    "track_id",
    "track_genre",
    "artists",
    "duration_ms",
    "popularity",
)
REQUIRED_PLAY_COLUMNS = PLAY_KEY


def empty_table(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    fields = StructType.fromDDL(schema_ddl)
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(columns).limit(0)
