"""Read the CSV files in a landing folder as lines, using Spark's text source.

Spark lists, splits and reads the files. Partners also send files whose names Spark treats as
hidden, so only those are first copied to visible names.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    last,
    left,
    length,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substr,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from playtally.filesystem import (
    absolute_path,
    exists,
    list_hidden_files,
    make_folder,
    qualified_uri,
)
from playtally.functions import csv_text

# Prepended to each segment of a copied file's path.
_VISIBLE_PREFIX = "shown-"

_POSITIONS_PER_BUCKET = 256


def read_landing_lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    prefix: str,
    copies_dir: str,
) -> DataFrame:
    """Read each ``line`` of the ``.csv`` files under ``folder/prefix``, in batch or streaming mode.

    ``file`` is the URL-encoded path relative to ``folder``, and ``block_start`` is the offset of
    the file split. Hidden files are copied to ``copies_dir`` unless they are already there.
    """
    input_dir = posixpath.join(folder, prefix.strip("/")).rstrip("/")
    keys = (
        posixpath.join(prefix.strip("/"), key)
        for key in list_hidden_files(spark, input_dir)
    )
    _copy_to_visible_names(
        spark, folder, [key for key in keys if key.endswith(".csv")], copies_dir
    )

    def read_lines(path: str, root: str) -> DataFrame:
        uri = col("_metadata.file_path")
        root_depth = absolute_path(spark, root).rstrip("/").count("/")
        slash_count = when(uri.contains("://"), root_depth + 3).otherwise(
            root_depth + 1
        )
        root_uri = call_function("substring_index", uri, lit("/"), slash_count)
        lines = reader.text(
            path, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
        )
        return lines.select(
            substr(uri, length(root_uri) + 2).alias("file"),
            col("_metadata.file_block_start").alias("block_start"),
            col("value").alias("line"),
        )

    original_name = regexp_replace("file", f"(?<![^/]){_VISIBLE_PREFIX}", "")
    copied_lines = read_lines(copies_dir, copies_dir).withColumn("file", original_name)
    if isinstance(reader, DataFrameReader) and not exists(spark, input_dir):
        return copied_lines
    return read_lines(input_dir, folder).unionByName(copied_lines)


def _copy_to_visible_names(
    spark: SparkSession, source_dir: str, keys: list[str], target_dir: str
) -> None:
    make_folder(spark, target_dir)
    names = {
        key: "/".join(_VISIBLE_PREFIX + part for part in key.split("/")) for key in keys
    }
    pending = {
        key: name
        for key, name in names.items()
        if not exists(spark, f"{target_dir}/{name}")
    }
    uris = [
        re.sub(r"\As3[an]:", "s3:", qualified_uri(spark, path))
        for path in (source_dir, target_dir)
    ]

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_root), (target_fs, target_root) = map(
            fs.FileSystem.from_uri, uris
        )
        for batch in batches:
            for key, name in zip(*batch.to_pydict().values()):
                path = f"{target_root}/{name}"
                target_fs.create_dir(posixpath.dirname(path))
                fs.copy_files(
                    f"{source_root}/{key}", f"{path}.draft", source_fs, target_fs
                )
                target_fs.move(f"{path}.draft", path)
            yield batch

    if pending:
        pending_df = spark.createDataFrame(
            pa.table({"key": list(pending), "name": list(pending.values())})
        )
        pending_df.mapInArrow(copy_partition, pending_df.schema).write.format(
            "noop"
        ).mode("append").save()


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Reassemble the records in each ``file`` that were split by a newline in a quoted field.

    A quoted field spans lines only if the file's next unpaired quote closes it. An unmatched quote
    therefore corrupts only its own line, not the rest of the file as in Spark's multiline mode.
    Only the positions of unpaired quotes are sorted per file; the lines stay distributed.
    """

    def bucket_id(column_name: str) -> Column:
        return call_function("div", col(column_name), lit(_POSITIONS_PER_BUCKET))

    ranges = _multiline_record_ranges(lines).select(
        col("file").alias("torn_file"),
        "first",
        "last",
        explode(sequence(bucket_id("first"), bucket_id("last"))).alias("bucket"),
    )
    join_condition = (
        (col("file") == col("torn_file"))
        & (bucket_id("position") == col("bucket"))
        & col("position").between(col("first"), col("last"))
    )
    sorted_lines = sort_array(collect_list(struct("position", "line")))
    merged = (
        lines.join(ranges, join_condition)
        .groupBy("file", "first")
        .agg(array_join(sorted_lines["line"], "\n").alias("line"))
        .withColumnRenamed("first", "position")
    )
    return (
        lines.join(ranges, join_condition, "left_anti")
        .select(merged.columns)
        .union(merged)
    )


def _multiline_record_ranges(lines: DataFrame) -> DataFrame:
    """Return the ``file`` and the ``first`` and ``last`` positions of each multiline record."""
    line = col("line")
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, 0
    )
    reverse_window = file_window.orderBy(desc("position"))
    opens = col("opens")
    closes = col("closes")
    flipped = col("flipped")

    # A line that could both open and close a field toggles the quote state; any other sets it.
    base_state = last(when(~(opens & closes), opens != flipped), ignorenulls=True).over(
        running_window
    )
    ends_in_quotes = coalesce(base_state, lit(False)) != flipped
    next_closes = last(closes, True).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    record_end = F.min(when(~col("goes_on"), col("position"))).over(reverse_window)
    return (
        lines.filter(csv_text.has_unpaired_quote(line))
        .withColumns(
            {
                "opens": csv_text.opens_quoted_field(line),
                "closes": csv_text.closes_quoted_field(line),
            }
        )
        .withColumn("flipped", count_if(opens & closes).over(running_window) % 2 == 1)
        .withColumn("goes_on", (ends_in_quotes & next_closes).eqNullSafe(True))
        .withColumn("last", record_end)
        .groupBy("file", "last")
        .agg(F.min("position").alias("first"))
        .filter(col("first") < col("last"))
    )
