"""Tests for ingesting landing files with mixed schemas. All file contents are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from playtally.plans.from_files import genre_kpis_from_files, hourly_kpis_from_files
from playtally.sources import landing
from playtally.sources.landing import FILE_ORDER, LandingFiles, ingest_landing_files
from playtally.sources.lines import join_quoted_lines, read_landing_lines
from tests.support import make_catalogue, write_landing_files, sorted_rows, make_table

HEADER = "user_id,track_id,listen_time\n"


def test_columns_are_matched_by_name_and_rejects_are_reported(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "landing zone",
        {
            "plays/a.csv": HEADER + "1,10,t1\n\n2,NA\n3,30,t3,surplus\n",
            "plays/sub/_b.csv": "\N{ZERO WIDTH NO-BREAK SPACE}Track ID,Device.Name,USER_ID\r\n"
            '40,"car,\r\n""rear""",4',
            "plays/colliding.csv": "user_id,User ID\n5,5\n",
            "plays/quoting.csv": HEADER + '6,"6"0,t6\n',
            "plays/empty.csv": "",
            "plays/upper.CSV": HEADER + "7,70,t7\n",
            "other/c.csv": HEADER + "8,80,t8\n",
        },
    )
    for _ in range(2):
        result = ingest_landing_files(
            spark, landing_dir, str(tmp_path / "staged"), prefix="plays/"
        )
    staged = result.staged.drop("record_position")
    assert staged.columns == [
        "object_key",
        "user_id",
        "track_id",
        "listen_time",
        "device.name",
    ]
    assert sorted_rows(staged) == [
        ("plays/a.csv", "1", "10", "t1", None),
        ("plays/a.csv", "2", None, None, None),
        ("plays/sub/_b.csv", "4", "40", None, 'car,\r\n"rear"'),
    ]
    assert sorted_rows(result.rejected_records.select("problem", "record")) == [
        ("broken_quoting", '6,"6"0,t6'),
        ("surplus_fields", "3,30,t3,surplus"),
    ]
    assert sorted_rows(result.rejected_files) == [
        ("plays/colliding.csv", ["user_id", "user_id"], "colliding_columns")
    ]


@pytest.mark.parametrize(
    "files", [{}, {"notes.txt": "hello"}], ids=["absent", "no CSV"]
)
def test_returns_empty_table_without_csv_files(spark, tmp_path, files):
    landing_dir = write_landing_files(tmp_path / "landing", files)
    plays = ingest_landing_files(spark, landing_dir, str(tmp_path / "staged")).plays()
    assert plays.columns == [
        "object_key",
        "user_id",
        "track_id",
        "listen_time",
        "extra_values",
    ]
    assert plays.isEmpty()


@pytest.mark.parametrize("block_bytes", [1, 7, 64, 10_000])
def test_parsing_is_independent_of_input_split_boundaries(
    spark, tmp_path, settings, block_bytes
):
    rng = random.Random(block_bytes)
    records = [
        tuple("".join(rng.choices('aé,"\n', k=rng.randint(1, 6))) for _ in range(2))
        for _ in range(60)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("a", "b\nb"), *records])
    landing_dir = write_landing_files(tmp_path, {"a.csv": buffer.getvalue()})
    settings({"spark.sql.files.maxPartitionBytes": str(block_bytes)})
    lines = read_landing_lines(
        spark, spark.read, landing_dir, "", str(tmp_path / "copies")
    ).checkpoint()
    assert lines.rdd.getNumPartitions() >= len(buffer.getvalue()) // block_bytes
    settings({"spark.sql.files.maxPartitionBytes": "128m"})
    landing_files = LandingFiles(lines)
    parsed = landing.drop_malformed_records(landing_files.records(["a", "b\nb"]))
    assert parsed.orderBy(*FILE_ORDER).drop(*FILE_ORDER).collect() == records


def test_ignores_files_added_after_listing(spark, tmp_path):
    landing_files = LandingFiles.under(
        spark, write_landing_files(tmp_path, {"a.csv": HEADER + "1,1,t\n"})
    )
    records = landing_files.records(["user_id"])
    write_landing_files(tmp_path, {"b.csv": HEADER + "2,2,t\n"})
    assert records.count() == 1


def test_rejects_only_headerless_file_when_column_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "_WIDEST_TABLE", 3)
    files = {"a.csv": "1,2\n3,4\n", "b.csv": HEADER + "1,1,t\n", "c.csv": HEADER}
    result = ingest_landing_files(
        spark,
        write_landing_files(tmp_path / "landing", files),
        str(tmp_path / "staged"),
    )
    assert sorted_rows(result.plays()) == [("b.csv", "1", "1", "t", 0)]
    assert sorted_rows(result.rejected_files) == [
        ("a.csv", ["1", "2"], "too_many_column_names")
    ]


def test_unbalanced_quote_rejects_only_the_affected_record(spark, tmp_path, caplog):
    malformed = ['1,12",t', '1,"12,t', '1,"13,t']
    valid_csv = "2,2,t\n" * 500 + '3,"two\n\nbreaks",t\n'
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {"a+b.csv": HEADER + "".join(f"{line}\n{valid_csv}" for line in malformed)},
    )
    result = ingest_landing_files(spark, landing_dir, str(tmp_path / "staged"))
    assert sorted_rows(result.staged.groupBy("object_key", "track_id").count()) == [
        ("a+b.csv", "2", 1500),
        ("a+b.csv", "two\n\nbreaks", 3),
    ]
    assert [
        row.record for row in result.rejected_records.orderBy(*FILE_ORDER).collect()
    ] == malformed
    assert "3 records were rejected" in caplog.text


def test_file_with_unbalanced_quotes_stays_distributed_across_partitions(
    spark, settings, no_broadcast
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = ['1,12",t', *["2,2,t"] * 10_000, '3,"' + "long\n" * 600 + '",t', "4,4,t"]
    rows = [("a.csv", *line) for line in enumerate("\n".join(records).split("\n"))]
    lines = make_table(
        spark, "file string, position long, line string", rows
    ).repartition(8)
    result = join_quoted_lines(lines).withColumn("task", spark_partition_id()).collect()
    assert [row.line for row in sorted(result)] == records
    assert max(Counter(row.task for row in result).values()) < len(records) / 2


def test_single_line_records_are_parsed_without_python_udfs_or_shuffle(spark, tmp_path):
    landing_files = LandingFiles.under(
        spark, write_landing_files(tmp_path, {"a.csv": HEADER + '1,"1,5",t\n'})
    )
    records = landing_files.records(["track_id"])
    assert records.first().track_id == "1,5"
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Exchange hashpartitioning")
    )


def test_kpis_from_files_break_ties_by_file_order_and_quarantine_invalid_rows(
    spark, tmp_path
):
    tracks = make_catalogue(spark, [(id_, "pop", "Ann", 1000, "50") for id_ in "123"])
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {
            "a.csv": HEADER + "1,3,pending\n1,2,2025-03-03T10:00:00+02:00\n",
            "b.csv": HEADER + "2,1,2025-03-03 10:30:00\n",
            "c.csv": "user_id,track_id,timestamp\n3,1,2025-03-03 10:30:00\n",
        },
    )
    genre_df = genre_kpis_from_files(landing_dir, tracks, str(tmp_path / "genres"))
    assert genre_df.collect() == [("pop", 3, 1000, 1500, "3")]
    rejected_files = spark.read.parquet(str(tmp_path / "genres/rejected_files"))
    assert sorted_rows(rejected_files.select("object_key", "problem")) == [
        ("c.csv", "missing_columns")
    ]

    hourly_df = hourly_kpis_from_files(landing_dir, tracks, str(tmp_path / "hours"))
    assert hourly_df.collect() == [(10, 2, "Ann", 1)]
    quarantined = spark.read.parquet(
        str(tmp_path / "hours/records/outcome=quarantined")
    )
    assert sorted_rows(quarantined.select("object_key", "written_time")) == [
        ("a.csv", "pending")
    ]
