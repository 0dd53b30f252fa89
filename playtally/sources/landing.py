"""Read a landing folder of play-log CSV files whose schemas differ from file to file.

Spark's CSV source matches columns across files by position, which silently swaps ``user_id`` and
``track_id`` when a partner reorders them. This module joins each line to its own file's header and
resolves columns by name. Files and records that do not match are rejected and reported.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    size,
    transform,
    url_decode,
    when,
)

from playtally.functions import csv_text
from playtally.functions.missing import null_if_missing
from playtally.functions.names import quoted_col, normalize_name
from playtally.operators.joins import lookup_join
from playtally.operators.skew import KeySkewStats
from playtally.operators.stacking import stack
from playtally.schemas import REQUIRED_PLAY_COLUMNS, empty_table
from playtally.scratch import temporary_dir
from playtally.sinks.files import write_parquet, write_with_quarantine
from playtally.sources.lines import (
    join_quoted_lines,
    read_landing_lines,
    strip_carriage_return,
)

_log = logging.getLogger(__name__)

TIME_COLUMNS = ("listen_time",)

# Lineage columns. Sorting by them restores the order of the records in the source files.
FILE_ORDER = ("object_key", "record_position")

# Column names used internally during reading and staging.
_RESERVED_COLUMNS = (
    *FILE_ORDER,
    "problem",
    "record",
    "is_complete",
    "parsed_time",
    "outcome",
)

# Limit on distinct column names. Exceeding it means data rows are being parsed as headers.
_WIDEST_TABLE = 5_000

_ROW_NUMBER_BITS = 33


def column_name_for_header(name: str) -> str:
    """Return the column name for a header field, adding a prefix if it is empty or reserved."""
    return f"field {name}" if not name or name in _RESERVED_COLUMNS else name


def missing_header_names(names: Column, required_columns: Sequence[str]) -> Column:
    """Return the ``required_columns`` missing from a header, preserving their order."""
    return array_except(lit(list(required_columns)).cast("array<string>"), names)


def drop_malformed_records(records: DataFrame) -> DataFrame:
    """Keep the records that match their file's header, and drop the validation columns."""
    return records.filter("problem IS NULL").drop("problem", "record", "is_complete")


class LandingFiles:
    """Parser for whole CSV files read by :func:`~playtally.sources.lines.read_landing_lines`.

    If a file has no ``listen_time``, the first of ``time_columns`` present is used instead.
    A file is rejected if it has duplicate column names or lacks any of ``required_columns``.
    The files are read once and materialized in ``work_dir`` or a temporary directory.
    """

    def __init__(
        self,
        lines: DataFrame,
        required_columns: Sequence[str] = (),
        time_columns: Sequence[str] = TIME_COLUMNS,
        work_dir: str | None = None,
    ):
        self._work_dir = work_dir or temporary_dir(lines.sparkSession, "landing")
        self._source = lines
        self._required = required_columns
        self._time_columns = [*TIME_COLUMNS, *map(normalize_name, time_columns)]

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        folder: str,
        prefix: str = "",
        required_columns: Sequence[str] = (),
        time_columns: Sequence[str] = TIME_COLUMNS,
    ) -> LandingFiles:
        """Load the ``.csv`` files now under ``folder/prefix``, with keys relative to ``folder``."""
        lines = read_landing_lines(
            spark, spark.read, folder, prefix, temporary_dir(spark, "copies")
        )
        return cls(lines, required_columns, time_columns)

    @cached_property
    def files(self) -> DataFrame:
        """Each non-empty file's key, column ``names`` and rejection reason (``problem``)."""
        files = self._headed_files
        column_names = self._summary.names
        if len(column_names) <= _WIDEST_TABLE:
            return files
        excess_names = array_except("names", lit(column_names[:_WIDEST_TABLE]))
        problem = coalesce(
            "problem", when(size(excess_names) > 0, "too_many_column_names")
        )
        return files.withColumn("problem", problem)

    def all_names(self) -> list[str]:
        """Return up to 5,000 of the most common column names. Files with others are rejected."""
        return sorted(self._summary.names[:_WIDEST_TABLE])

    def records(self, names: Sequence[str]) -> DataFrame:
        """Parse the accepted files into records, with a string column for each of ``names``.

        A field is null if it is absent, empty or a missing-value token. ``is_complete`` is true if
        every requested column in the record's own file is non-null. A record with malformed quoting
        or more fields than its header has the reason in ``problem`` and its raw text in ``record``.
        """
        indices = array(
            *(array_position("names", name).cast("int") - 1 for name in names)
        )
        file_schemas = self.files.filter("problem IS NULL").withColumns(
            {"places": indices, "width": size("names")}
        )
        lines = stack({"file": self._lines, "rejoined": self._rejoined}, "read_from")
        text, fields = col("text"), col("fields")
        is_full_record = ~col("has_unpaired_quotes") | (col("read_from") == "rejoined")
        problem = when(csv_text.has_broken_quoting(text), "broken_quoting").when(
            size(fields) > col("width"), "surplus_fields"
        )
        values = [
            null_if_missing(get(fields, col("places")[i])) for i in range(len(names))
        ]
        null_flags = (
            value.isNull() & (col("places")[i] >= 0) for i, value in enumerate(values)
        )
        return (
            self._joined_to(
                lines, file_schemas.drop("names", "problem", "lines", "first_line")
            )
            .filter(
                (text != "")
                & is_full_record
                & (col("position") > col("first_position"))
            )
            # Wrapping the fields in a generator stops Spark from inlining the parse expression
            # into every downstream filter.
            .withColumn(
                "fields",
                explode(array(csv_text.parse_fields(text, self._summary.width))),
            )
            .select(
                "object_key",
                col("position").alias("record_position"),
                *(
                    value.alias(column_name_for_header(name))
                    for name, value in zip(names, values)
                ),
                (~array_contains(array(lit(False), *null_flags), True)).alias(
                    "is_complete"
                ),
                when(problem.isNotNull(), text).alias("record"),
                problem.alias("problem"),
            )
        )

    def report_rejected_files(self, path: str) -> DataFrame:
        """Write and return a report of the rejected files, with their column names and reasons."""
        rejected = self.files.filter("problem IS NOT NULL").select(
            "object_key", "names", "problem"
        )
        return log_rejects(write_parquet(rejected, path), "landing files", path)

    def _joined_to(self, lines: DataFrame, files: DataFrame) -> DataFrame:
        skew_stats = KeySkewStats(self._line_counts, weight="lines")
        joined = lookup_join(lines, files, "file", skew_of=skew_stats)
        return joined.withColumn("text", strip_carriage_return(col("line")))

    @cached_property
    def _lines(self) -> DataFrame:
        # A split has fewer lines than bytes, so positions increase monotonically within a file.
        row_in_partition = monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)
        position = (col("block_start") + row_in_partition).alias("position")
        numbered_lines = self._source.select("file", position, "line")
        return write_parquet(numbered_lines, f"{self._work_dir}/lines")

    @cached_property
    def _line_counts(self) -> DataFrame:
        """Per-file stats for non-empty lines: count, first position and an unpaired-quote flag."""
        lines = self._lines.withColumn("text", strip_carriage_return(col("line")))
        # Aggregating a string would force a sort of all lines, so the first line is joined later.
        return write_parquet(
            lines.filter("text != ''")
            .groupBy("file")
            .agg(
                F.count("*").alias("lines"),
                F.min("position").alias("first_position"),
                bool_or(csv_text.has_unpaired_quote(col("text"))).alias(
                    "has_unpaired_quotes"
                ),
            ),
            f"{self._work_dir}/line-counts",
        )

    @cached_property
    def _overview(self) -> Row:
        """The max header position (``last_header``) and whether any file has unpaired quotes."""
        return self._line_counts.agg(
            F.max("first_position").alias("last_header"),
            bool_or("has_unpaired_quotes").alias("unpaired_quotes"),
        ).first()

    @cached_property
    def _first_lines(self) -> DataFrame:
        """Each file's first line, and whether the file may contain multiline records."""
        # This predicate is pushed down, so Parquet statistics can skip the pages of later lines.
        candidates = self._lines.filter(
            col("position") <= self._overview.last_header
        ).select(
            "file",
            col("position").alias("first_position"),
            strip_carriage_return(col("line")).alias("first_line"),
        )
        first_lines = self._line_counts.join(candidates, ["file", "first_position"])
        return first_lines.dropDuplicates(["file"])

    @cached_property
    def _rejoined(self) -> DataFrame:
        """The records of files with unpaired quotes, with multiline records reassembled."""
        multiline_files = self._line_counts.filter("has_unpaired_quotes").select("file")
        if not self._overview.unpaired_quotes:
            return empty_table(
                multiline_files.sparkSession, "file string, position long, line string"
            )
        lines = self._joined_to(self._lines, multiline_files).select(
            self._lines.columns
        )
        return write_parquet(
            join_quoted_lines(lines).filter(strip_carriage_return(col("line")) != ""),
            f"{self._work_dir}/rejoined",
        )

    @cached_property
    def _headed_files(self) -> DataFrame:
        headers = self._rejoined.groupBy("file").agg(
            min_by("line", "position").alias("line")
        )
        header = coalesce(strip_carriage_return(col("line")), "first_line")
        names = col("names")
        time_column = get(array_intersect(lit(self._time_columns), names), 0)
        renamed = transform(
            names, lambda n: when(n == time_column, "listen_time").otherwise(n)
        )
        problem = when(csv_text.has_duplicates(names), "colliding_columns").when(
            size(missing_header_names(names, self._required)) > 0, "missing_columns"
        )
        return write_parquet(
            self._first_lines.join(headers, "file", "left")
            .withColumn("object_key", url_decode(replace("file", lit("+"), lit("%2B"))))
            .withColumn("names", csv_text.header_names(header))
            .withColumn("names", renamed)
            .withColumn("problem", problem)
            .drop("line"),
            f"{self._work_dir}/headers",
        )

    @cached_property
    def _summary(self) -> Row:
        """The ``names`` in valid headers, most common first, and the maximum header ``width``."""
        column_stats = (
            self._headed_files.filter("problem IS NULL")
            .select(explode("names").alias("name"), size("names").alias("width"))
            .groupBy("name")
            .agg(F.count("*").alias("files"), F.max("width").alias("width"))
            .orderBy(desc("files"), "name")
            .take(_WIDEST_TABLE + 1)
        )
        max_width = max((row.width for row in column_stats), default=0)
        return Row(
            names=[row.name for row in column_stats],
            width=min(max_width, _WIDEST_TABLE),
        )


def log_rejects(rejects: DataFrame, kind: str, path: str) -> DataFrame:
    """Log the number of ``rejects`` stored at ``path``, if any, and return them."""
    if count := rejects.count():
        _log.warning("%d %s were rejected; see %s", count, kind, path)
        return rejects
    # Known to be empty, so limit(0) lets the caller's own checks avoid another scan.
    return rejects.limit(0)


@dataclass(frozen=True)
class IngestResult:
    """The staged table from an ingestion run, with the rejected records and files."""

    staged: DataFrame
    rejected_records: DataFrame
    rejected_files: DataFrame

    def plays(self) -> DataFrame:
        """Return each record's file key, play columns and count of non-null ``extra_values``."""
        base_columns = (*FILE_ORDER, *REQUIRED_PLAY_COLUMNS)
        non_null_flags = [
            quoted_col(name).isNotNull()
            for name in self.staged.columns
            if name not in base_columns
        ]
        extra_values = size(array_remove(array(*non_null_flags), False)).alias(
            "extra_values"
        )
        return self.staged.select("object_key", *REQUIRED_PLAY_COLUMNS, extra_values)


def ingest_landing_files(
    spark: SparkSession, folder: str, staging_dir: str, prefix: str = ""
) -> IngestResult:
    """Merge all CSV files under ``folder/prefix`` into one staged table, matching columns by name.

    The table has the union of the files' columns, and always the three required play columns. It is
    written to ``staging_dir/records`` alongside the quarantined records, and the rejected files
    are listed in ``staging_dir/rejected_files``.
    """
    landing = LandingFiles.under(spark, folder, prefix)
    column_names = list(dict.fromkeys([*REQUIRED_PLAY_COLUMNS, *landing.all_names()]))
    staged, rejected = write_with_quarantine(
        landing.records(column_names),
        col("problem").isNotNull(),
        f"{staging_dir}/records",
    )
    log_rejects(rejected, "records", f"{staging_dir}/records")
    return IngestResult(
        staged=drop_malformed_records(staged),
        rejected_records=rejected.select(*FILE_ORDER, "problem", "record"),
        rejected_files=landing.report_rejected_files(f"{staging_dir}/rejected_files"),
    )
