"""Deduplicate plays and monitor the data quality of the raw feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from playtally.operators.joins import lookup_join
from playtally.operators.plays import with_listen_date
from playtally.quality.raw_plays import play_error_conditions
from playtally.schemas import PLAY_KEY, PLAY_KEY_SCHEMA, RAW_PLAY_SCHEMA
from playtally.sinks.partitioned import MergeTable, PartitionedTable
from playtally.sources.tables import complete_plays
from playtally.streaming.base import StreamingJob


class DistinctPlays(StreamingJob):
    """Deduplicate plays across batches, however late a duplicate arrives.

    Each batch is compared only with the date partitions it has plays for. New plays are
    appended, so existing data is never rewritten.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        schema = f"{PLAY_KEY_SCHEMA}, listen_date date"
        self._plays = PartitionedTable(
            spark, f"{state_dir}/plays", schema, "listen_date"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        plays = with_listen_date(complete_plays(batch_df).select(*PLAY_KEY))
        self._plays.insert_absent(plays, PLAY_KEY)

    def result(self) -> DataFrame:
        return self._plays.read()


class QualityMonitor(StreamingJob):
    """Maintain error counts per source file, with an ``alert`` above ``alert_percent`` bad rows.

    The table grows with every ingested file, but old files rarely receive more rows. Each file
    therefore stays in the ``generation`` partition (a range of batches) where it first appeared. A
    batch rewrites only the latest generation and those containing the files it updates.
    """

    input_layout = RAW_PLAY_SCHEMA

    _COUNTS = (
        "n_rows",
        "invalid_user_ids",
        "invalid_track_ids",
        "invalid_timestamps",
        "bad_rows",
    )
    _BATCHES_PER_GENERATION = 24

    def __init__(self, spark: SparkSession, state_dir: str, alert_percent: int = 10):
        super().__init__(spark, state_dir)
        self._alert_percent = alert_percent
        count_fields = ", ".join(f"{name} bigint" for name in self._COUNTS)
        schema = f"source_file string, {count_fields}, generation int"
        self._files = MergeTable(spark, f"{state_dir}/files", schema, "generation")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._files.has_merged(batch_id):
            return
        existing_files = self._files.read().select("source_file", "generation")
        batch_files = batch_df.select("source_file").distinct()
        matched_files = lookup_join(
            existing_files, batch_files, "source_file", "left_semi"
        )
        error_conditions = play_error_conditions()
        counts = (
            batch_df.withColumns(error_conditions)
            .groupBy("source_file")
            .agg(
                count("*").alias("n_rows"),
                *(count_if(error).alias(f"{error}s") for error in error_conditions),
                count_if(greatest(*error_conditions)).alias("bad_rows"),
            )
            .join(matched_files, "source_file", "left")
            .fillna({"generation": batch_id // self._BATCHES_PER_GENERATION})
        )
        self._files.upsert(batch_id, counts, self._add_up)

    def _columns_of_record(self) -> dict[str, Column]:
        return {
            **{name: col(name) for name in PLAY_KEY},
            "source_file": col("object_key"),
        }

    def _fault_of_row(self, row: Column) -> Column:
        """Accept every row, since this job needs to count the invalid ones."""
        return lit(None)

    def _add_up(self, counts: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in self._COUNTS)
        return counts.groupBy("source_file", "generation").agg(*totals)

    def result(self) -> DataFrame:
        alert = col("bad_rows") * 100 > col("n_rows") * self._alert_percent
        return self._files.read().drop("generation").withColumn("alert", alert)
