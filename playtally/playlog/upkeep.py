"""Deduplicated, date-partitioned copies of the play log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by

from playtally.functions.missing import is_missing_text
from playtally.functions.parsing import is_valid_id, try_parse_timestamp_ntz
from playtally.functions.wallclock import calendar_date
from playtally.operators.plays import with_listen_date
from playtally.quality.raw_plays import quarantine
from playtally.schemas import PLAY_KEY, PLAY_KEY_SCHEMA
from playtally.sinks.partitioned import PartitionedTable

_COMPACT_SCHEMA = f"{PLAY_KEY_SCHEMA}, seq bigint, delivered_at timestamp_ntz, copies bigint, listen_date date"
_MERGED_SCHEMA = f"{PLAY_KEY_SCHEMA}, origin string, listen_date date"

# Up to 18 digits always fit in a bigint.
_STORABLE_USER_ID = r"\A[0-9]{1,18}\z"


def compact_play_log(plays: DataFrame, path: str) -> DataFrame:
    """Write deduplicated plays, keeping the first delivery and counting deliveries in ``copies``."""
    table = PartitionedTable(plays.sparkSession, path, _COMPACT_SCHEMA, "listen_date")
    table.overwrite(
        plays.groupBy(*PLAY_KEY).agg(
            F.min("seq").alias("seq"),
            min_by("delivered_at", "seq").alias("delivered_at"),
            count("*").alias("copies"),
            calendar_date("listen_time").alias("listen_date"),
        )
    )
    return table.read()


class MergedPlayLog:
    """Deduplicated plays from multiple feeds, each with the ``origin`` that first supplied it."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, _MERGED_SCHEMA, "listen_date")

    def add(self, plays: DataFrame, origin: str) -> None:
        """Insert plays not already in the log. ``plays`` must be typed and complete."""
        source_df = with_listen_date(
            plays.select(*PLAY_KEY, lit(origin).alias("origin"))
        )
        self._table.insert_absent(source_df, PLAY_KEY)

    def add_raw(
        self, raw_plays: DataFrame, origin: str, validation_path: str
    ) -> DataFrame:
        """Parse and insert string-typed plays; quarantine and return the invalid rows."""
        parsed_time = try_parse_timestamp_ntz(col("listen_time"))
        error_conditions = {
            "invalid_user_id": ~is_valid_id(col("user_id"), _STORABLE_USER_ID),
            "missing_track_id": is_missing_text(col("track_id")),
            "invalid_timestamp": parsed_time.isNull(),
        }
        valid_df, rejected_df = quarantine(raw_plays, error_conditions, validation_path)
        typed_cols = {
            "user_id": col("user_id").cast("bigint"),
            "listen_time": parsed_time,
        }
        self.add(valid_df.withColumns(typed_cols), origin)
        return rejected_df

    def read(self) -> DataFrame:
        """Read all stored plays with their origin."""
        return self._table.read().drop("listen_date")
