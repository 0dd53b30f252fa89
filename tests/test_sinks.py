"""Tests that sink tables stay consistent after rejected writes, failures, and retries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from playtally.sinks.partitioned import MergeTable, PartitionedTable
from tests.support import data_files, sorted_rows, make_table

COUNTS_SCHEMA = "key string, n bigint, part int"


class TestMergeTable:
    @pytest.fixture
    def add(self, spark, tmp_path):
        def upsert_counts(version, rows):
            table = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, "part")
            table.upsert(version, make_table(spark, COUNTS_SCHEMA, rows), self.add_up)
            return sorted_rows(spark.read.parquet(str(tmp_path)))

        return upsert_counts

    @staticmethod
    def add_up(rows):
        return rows.groupBy("key", "part").agg(F.sum("n").alias("n")).filter("n != 0")

    def test_upsert_rewrites_only_affected_partitions_and_skips_replays(
        self, add, tmp_path
    ):
        add(0, [("a", 1, 1), ("b", 1, 2), ("c", 1, None)])
        files_before = data_files(tmp_path / "part=2")
        for version in (1, 1, 0):
            stored = add(version, [("a", 5, 1), ("c", 1, None), ("d", 1, 3)])
            assert stored == [("a", 6, 1), ("b", 1, 2), ("c", 2, None), ("d", 1, 3)]
        assert data_files(tmp_path / "part=2") == files_before

    def test_upsert_can_empty_a_partition(self, add):
        add(0, [("a", 1, 1), ("b", 1, 2), ("c", 1, None)])
        assert add(1, [("a", -1, 1), ("c", -1, None)]) == [("b", 1, 2)]

    @pytest.mark.parametrize("failing_version", [0, 1])
    def test_retry_after_partial_write_applies_upsert_exactly_once(
        self, add, monkeypatch, failing_version
    ):
        def fail_after_partial_write(self, rows, emptied=()):
            PartitionedTable.replace_partitions(self, rows.filter("part = 1"))
            raise ConnectionError

        rows = [("a", 1, 1), ("b", 1, 2)]
        for version in (0, 1):
            if version == failing_version:
                with monkeypatch.context() as patch, pytest.raises(ConnectionError):
                    patch.setattr(
                        MergeTable, "replace_partitions", fail_after_partial_write
                    )
                    add(version, rows)
            stored = add(version, rows)
        assert stored == [("a", 2, 1), ("b", 2, 2)]

    def test_upsert_rejects_table_created_by_another_writer(self, spark, add, tmp_path):
        existing_table = PartitionedTable(spark, str(tmp_path), COUNTS_SCHEMA, "part")
        existing_table.overwrite(make_table(spark, COUNTS_SCHEMA, [("a", 1, 1)]))
        with pytest.raises(FileExistsError):
            add(0, [("b", 1, 1)])


def test_skewed_partition_is_written_by_multiple_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    skewed_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "string(id) AS key", "id AS n", "int(id < 10) AS part"
    )
    PartitionedTable(spark, str(tmp_path), COUNTS_SCHEMA, "part").overwrite(skewed_df)
    assert len(data_files(tmp_path / "part=0")) == 8
    assert len(data_files(tmp_path / "part=1")) == 1
