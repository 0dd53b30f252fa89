"""Write a DataFrame to a directory in overwrite mode and read it back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import when

from playtally.sources.csv_tables import CSV_DIALECT, read_csv_lossless

# Multiline CSV files are not splittable (one task reads each), so cap the file size.
_RECORDS_PER_CSV_FILE = 2_000_000


def write_parquet(
    table: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``table`` as Parquet and return a DataFrame over the written files."""
    _overwrite_writer(table, partition_by).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_csv(
    table: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``table`` as UTF-8 CSV with a header and return a DataFrame over the written files.

    Nulls are written as empty fields and empty strings as ``""``. Leading and trailing whitespace,
    line breaks and microseconds are preserved. If ``table`` is sorted, reading the files in
    filename order gives the same row order.
    """
    _overwrite_writer(table, partition_by).options(
        **CSV_DIALECT,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=_RECORDS_PER_CSV_FILE,
    ).csv(path)
    return read_csv_lossless(table.sparkSession, path, table.schema)


def write_with_quarantine(
    table: DataFrame, is_rejected: Column, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write rows to ``outcome=accepted`` or ``outcome=quarantined`` and return both partitions.

    Both are written in one pass, so they are committed together and every row of ``table`` ends up
    in exactly one of them.
    """
    tagged_df = table.withColumn(
        "outcome", when(is_rejected, "quarantined").otherwise("accepted")
    )
    written_df = write_parquet(tagged_df, path, partition_by="outcome")
    return (
        written_df.filter("outcome = 'accepted'").drop("outcome"),
        written_df.filter("outcome = 'quarantined'").drop("outcome"),
    )


def _overwrite_writer(table: DataFrame, partition_by: str | None) -> DataFrameWriter:
    writer = table.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(partition_by) if partition_by else writer
