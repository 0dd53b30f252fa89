import pytest
from pyspark.sql.functions import assert_true, col
from playtally.quality.structure import require_rows
from playtally.sinks.files import write_parquet
from playtally.sources.landing import log_rejects
from tests.scaling.plans import executed_plan
from tests.support import sorted_rows, make_table


def test_require_rows_short_circuits_when_first_partition_has_rows(spark):
    fail_after_first_row = assert_true(col("id") == 0).isNull()
    require_rows("plays", spark.range(8, numPartitions=8).filter(fail_after_first_row))


def test_empty_rejects_are_not_rescanned(spark, tmp_path):
    stored = write_parquet(make_table(spark, "record string", []), str(tmp_path))
    rejects = log_rejects(stored, "records", str(tmp_path))
    assert rejects.schema == stored.schema and "FileScan" not in executed_plan(rejects)


def test_log_rejects_preserves_nulls_and_duplicates(spark):
    records = [("a",), ("a",), (None,)]
    rejects = log_rejects(
        make_table(spark, "record string", records), "records", "rejects"
    )
    assert sorted_rows(rejects) == records
