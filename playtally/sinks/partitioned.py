"""Partitioned Parquet tables, updated incrementally by rewriting only the affected partitions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from playtally.filesystem import exists, read_json_record, write_json_record
from playtally.schemas import empty_table
from playtally.sinks.files import write_parquet

_log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partitions = Collection[str | None]


class PartitionedTable:
    """A Parquet table partitioned by one low-cardinality column, such as a date or a bucket.

    Partitions are identified by their value as a string. The table can also be read directly with
    ``spark.read.parquet(path)``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema_ddl: str, partition_by: str
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._layout = schema_ddl
        self._schema = StructType.fromDDL(schema_ddl)

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions``."""
        requested_dirs = (
            [self.path] if partitions is None else map(self._folder, partitions)
        )
        existing_dirs = [
            directory for directory in requested_dirs if exists(self.spark, directory)
        ]
        if not existing_dirs:
            return empty_table(self.spark, self._layout)
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        return reader.parquet(*existing_dirs).select(self._schema.names)

    def partitions_of(self, rows: DataFrame) -> set[str | None]:
        """Return the distinct partition values in ``rows``."""
        values = rows.select(self.partition_by).distinct()
        return {value for (value,) in values.select(values[0].cast("string")).collect()}

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self._writer(rows, "overwrite").option(
            "partitionOverwriteMode", "static"
        ).save()

    def replace_partitions(self, rows: DataFrame, emptied: Partitions = ()) -> None:
        """Overwrite the partitions present in ``rows`` and truncate those in ``emptied``."""
        self._writer(rows, "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save()
        for path in map(self._folder, emptied):
            if exists(self.spark, path):
                write_parquet(
                    empty_table(self.spark, self._layout).drop(self.partition_by), path
                )

    def insert_absent(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert one row for each key in ``rows`` that is not already in the table.

        The key must determine the partition, and rows with the same key must be identical. Only
        the partitions present in ``rows`` are read, and none is rewritten. The call is idempotent:
        a retry inserts no duplicate keys, even after a partial failure.
        """
        new_df = rows.distinct()
        if exists(self.spark, self.path):
            existing_df = self.read(self.partitions_of(rows))
            join_keys = list(dict.fromkeys([*keys, self.partition_by]))
            new_df = new_df.join(existing_df, join_keys, "left_anti")
        self._writer(new_df, "append").save()

    def _folder(self, partition: str | None) -> str:
        return f"{self.path}/{self.partition_by}={partition or _NULL_PARTITION}"

    def _writer(self, rows: DataFrame, mode: str) -> DataFrameWriter:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        rebalanced_df = rows.to(self._schema).hint("rebalance", self.partition_by)
        writer = (
            rebalanced_df.write.format("parquet")
            .mode(mode)
            .partitionBy(self.partition_by)
        )
        return writer.option("path", self.path)


class MergeTable(PartitionedTable):
    """A partitioned table that applies versioned changes from a single writer exactly once.

    Merges such as incrementing counts are not idempotent. The new contents of the affected
    partitions are therefore staged and recorded in a progress file before being copied into the
    table. Recovery only repeats the copy, so nothing is recomputed from a partially updated table.
    """

    def merge(
        self,
        version: int,
        partitions: Partitions,
        rebuild: Callable[[DataFrame], DataFrame],
        inputs: Sequence[str] = (),
    ) -> None:
        """Overwrite ``partitions`` with the result of applying ``rebuild`` to their current rows.

        The result may include new partitions. Versions must increase; a version at or below the
        last merged one is skipped as a replay. ``inputs`` are names recorded with the version to
        identify the data that the table now contains.
        """
        if self.has_merged(version):
            return
        if self.version() is None:
            self._first_load(
                version, rebuild(empty_table(self.spark, self._layout)), inputs
            )
            return
        rebuilt_df = rebuild(self.read(partitions)).to(self._schema)
        staged_df = write_parquet(rebuilt_df, self._aside("pending"))
        emptied = set(partitions) - self.partitions_of(staged_df)
        self._note(version, inputs, copied=False, emptied=emptied)
        self._finish_pending()

    def upsert(
        self,
        version: int,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge ``changes`` into the affected partitions.

        ``changes`` must match the table schema and have one row per key. ``combine`` receives the
        union of the existing rows and the changes, and must return one row per key.
        """
        if self.has_merged(version):
            return
        if self.version() is None:
            self._first_load(version, changes)
            return
        changes = write_parquet(changes, self._aside("changes"))
        affected_partitions = self.partitions_of(changes)
        self.merge(
            version, affected_partitions, lambda df: combine(df.unionByName(changes))
        )

    def version(self) -> int | None:
        """Complete any interrupted merge, then return the last merged version, if any."""
        return self._finish_pending()["version"]

    def inputs(self) -> list[str]:
        """Return the input names recorded by the last merge."""
        return self._finish_pending()["inputs"]

    def has_merged(self, version: int) -> bool:
        """Return whether the table is at ``version`` or later."""
        latest = self.version()
        if latest is None or version > latest:
            return False
        _log.info(
            "%s is at version %d; skipping version %d", self.path, latest, version
        )
        return True

    def _first_load(
        self, version: int, rows: DataFrame, inputs: Sequence[str] = ()
    ) -> None:
        # The initial load has no existing data to protect, so it skips staging.
        self._note(None)
        self.replace_partitions(rows)
        self._note(version, inputs)

    def _finish_pending(self) -> dict:
        progress = self._progress()
        if not progress["copied"]:
            staged_df = self.spark.read.schema(self._schema).parquet(
                self._aside("pending")
            )
            self.replace_partitions(staged_df, progress["emptied"])
            self._note(progress["version"], progress["inputs"])
        return progress

    def _progress(self) -> dict:
        progress = read_json_record(self.spark, self._aside("progress.json"))
        if (
            progress is None
            and exists(self.spark, self.path)
            and not self.read().isEmpty()
        ):
            raise FileExistsError(
                f"{self.path} holds a table that was not built by merges"
            )
        return {"version": None, "inputs": [], "copied": True, **(progress or {})}

    def _note(
        self,
        version: int | None,
        inputs: Sequence[str] = (),
        copied: bool = True,
        emptied: Partitions = (),
    ) -> None:
        progress = dict(
            version=version, inputs=list(inputs), copied=copied, emptied=list(emptied)
        )
        write_json_record(self.spark, self._aside("progress.json"), progress)

    def _aside(self, name: str) -> str:
        return f"{self.path}/_merge/{name}"
