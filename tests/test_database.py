"""Tests for JDBC reads and loads, using Spark's bundled Derby database embedded in its JVM."""

from __future__ import annotations

import uuid
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id
from playtally.schemas import USER_SCHEMA
from playtally.sources.database import Database
from playtally.sources.extract import extract_users_and_tracks
from playtally.sources.jobs import snapshot_database_tables
from playtally.sources.tables import ParquetFolder
from tests.support import time_at, make_catalogue, data_files, sorted_rows, make_table

USERS = [
    (id_, f" user {id_}", time_at(days=id_, microseconds=1))
    for id_ in (1, 5, 30, 2**15)
]


@pytest.fixture
def database(spark, tmp_path_factory) -> Database:
    log_path = tmp_path_factory.getbasetemp() / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    make_table(spark, USER_SCHEMA, USERS).coalesce(1).write.jdbc(url, "users")
    return Database(url, connections=3)


def execute(spark, database: Database, statement: str) -> None:
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    connection.createStatement().execute(statement)
    connection.close()


def test_partitioned_read_returns_all_rows(spark, database):
    users = database.read(spark, "users")
    assert users.rdd.getNumPartitions() == 3
    assert sorted_rows(users) == USERS


def test_explicit_partition_column_allows_nulls(spark, database):
    rows = [("a", time_at().date()), ("b", time_at(days=30).date()), ("c", None)]
    make_table(spark, "title string, released date", rows).coalesce(1).write.jdbc(
        database.url, "albums"
    )
    albums = replace(database, split_columns={"albums": "released"}).read(
        spark, "albums"
    )
    assert albums.rdd.getNumPartitions() == 3
    assert sorted_rows(albums) == rows


def test_snapshot_stages_users_and_tracks(spark, database, tmp_path):
    make_catalogue(spark, [("007", "pop", 'DJ "A"', 1000, "n/a")]).write.jdbc(
        database.url, "tracks"
    )
    for _ in range(2):
        staged = snapshot_database_tables(spark, database, str(tmp_path))
    assert sorted_rows(staged) == [
        ("tracks", None, None, None, "007", "title", "pop", 'DJ "A"', 1000, None),
        *(("users", *user, *[None] * 6) for user in USERS),
    ]


def test_missing_table_raises_or_falls_back_to_empty_extract(
    spark, database, tmp_path, caplog
):
    with pytest.raises((PySparkException, Py4JJavaError)):
        extract_users_and_tracks(spark, database, str(tmp_path))
    extract = extract_users_and_tracks(spark, database, str(tmp_path), fallback=True)
    assert sorted_rows(extract.summary()) == [
        ("tracks", True, 0, 0, 0),
        ("users", True, 0, 0, 0),
    ]
    assert "tracks" in str(extract.error).lower() and "tracks" in caplog.text


def test_mid_read_error_triggers_fallback(spark, tmp_path):
    make_table(spark, USER_SCHEMA, USERS).write.parquet(str(tmp_path / "users.parquet"))
    make_catalogue(spark, []).write.parquet(str(tmp_path / "tracks.parquet"))
    # Deliberately corrupt the last part file. The schema can still be inferred from the first.
    max(data_files(tmp_path / "users.parquet")).write_bytes(b"not Parquet at all")
    source = ParquetFolder(str(tmp_path))
    assert extract_users_and_tracks(
        spark, source, str(tmp_path / "out"), fallback=True
    ).error


def test_repr_omits_password():
    # Dummy test credentials.
    database = Database.postgresql(
        "db.example.com", 5432, "music", "reader", "made-up-secret"
    )
    assert database.url == "jdbc:postgresql://db.example.com:5432/music"
    assert "made-up-secret" not in repr(database)


def test_skewed_table_is_partitioned_evenly_by_string_key(spark, database):
    rows = [(f"{n}'", 7_200_000 if n == 1 else 200_000) for n in range(400)]
    tracks = make_table(spark, "track_id string, duration_ms long", rows).coalesce(1)
    tracks.write.option("createTableColumnTypes", "track_id VARCHAR(9)").jdbc(
        database.url, "tracks"
    )
    result = replace(database, connections=8).read(spark, "tracks")
    assert [
        row[1] for row in result.groupBy(spark_partition_id()).count().collect()
    ] == [50] * 8
    assert sorted_rows(result) == sorted(rows)
