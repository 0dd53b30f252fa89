"""Base class for streaming jobs.

Plays arrive up to weeks late and none may be dropped, so no watermark could ever evict Spark's
own state. State is kept in the stored tables instead. Each micro-batch is aggregated independently
and merged into them under its batch ID, which makes replaying a batch after a failure
idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when

from playtally.functions.parsing import to_integer, try_parse_timestamp_ntz
from playtally.schemas import PLAY_KEY, PLAY_SCHEMA
from playtally.sinks.files import write_with_quarantine
from playtally.sources.landing import TIME_COLUMNS, LandingFiles, log_rejects
from playtally.sources.lines import read_landing_lines

# By default, Spark ignores a new file last modified more than a week before the newest one.
_MAX_FILE_AGE = "36500d"


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and tables together in ``state_dir``.

    The landing folder must be append-only, and files must be fully written when they appear.
    """

    input_layout = PLAY_SCHEMA

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir

    def catch_up(
        self,
        landing_dir: str,
        file_format: str = "parquet",
        files_per_batch: int | None = None,
        time_columns: Sequence[str] = TIME_COLUMNS,
    ) -> None:
        """Process the files that no earlier run has read, blocking until they are all merged.

        Parquet files use the ``input_layout`` schema. CSV files are the raw feed, read as in
        :mod:`playtally.sources.landing`: all ``*.csv`` files, with columns matched by name and any
        of ``time_columns`` as the timestamp. Invalid input is quarantined per batch, with a reason,
        in ``rejected_files`` and ``rejected_records``. The format must not change between runs.
        """
        reader = self.spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if file_format == "csv":
            stream = read_landing_lines(
                self.spark, reader, landing_dir, "", f"{self.state_dir}/copies"
            )
            process_batch = partial(self._absorb_lines, time_columns)
        else:
            stream = reader.load(
                landing_dir, file_format, self.input_layout, recursiveFileLookup=True
            )
            process_batch = self.absorb
        query = (
            stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.state_dir}/progress")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the stored tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the latest batch."""

    def _columns_of_record(self) -> dict[str, Column]:
        """Map CSV fields to :meth:`absorb` columns. ``seq`` falls back to the record's position."""
        return {
            "seq": coalesce(to_integer(col("seq")), "record_position"),
            "user_id": to_integer(col("user_id")),
            "track_id": col("track_id"),
            "listen_time": try_parse_timestamp_ntz(col("listen_time")),
        }

    def _fault_of_row(self, row: Column) -> Column:
        """Return the rejection reason for a ``row`` parsed from CSV, or null if it is valid."""
        return coalesce(
            *(when(isnull(name), f"missing_{name}") for name in PLAY_KEY),
            *(when(row[name].isNull(), f"invalid_{name}") for name in PLAY_KEY),
        )

    def _absorb_lines(
        self, time_columns: Sequence[str], lines: DataFrame, batch_id: int
    ) -> None:
        files = LandingFiles(
            lines, PLAY_KEY, time_columns, work_dir=f"{self.state_dir}/batch"
        )
        files.report_rejected_files(f"{self.state_dir}/rejected_files/batch={batch_id}")
        row = struct(
            *(expr.alias(name) for name, expr in self._columns_of_record().items())
        )
        records = (
            files.records(["seq", *PLAY_KEY])
            .withColumn("row", row)
            .withColumn("problem", coalesce("problem", self._fault_of_row(col("row"))))
        )
        valid, rejected = write_with_quarantine(
            records, isnotnull("problem"), f"{self.state_dir}/batch/records"
        )
        rejected_path = f"{self.state_dir}/rejected_records/batch={batch_id}"
        rejected.drop("row", "is_complete").write.parquet(
            rejected_path, mode="overwrite"
        )
        log_rejects(rejected, "records", rejected_path)
        self.absorb(valid.select("row.*"), batch_id)
