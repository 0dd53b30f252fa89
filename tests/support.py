"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally import schemas

TABLES = (
    "streams",
    "tracks",
    "users",
    "raw_streams",
    "stream_files",
    "track_snapshots",
    "legacy_tracks",
    "genre_kpi_loads",
    "hourly_kpi_loads",
)

MONDAY = datetime(2025, 3, 3)


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def time_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from midnight on ``MONDAY``."""
    return MONDAY + timedelta(**offset)


def make_table(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def play_log(spark: SparkSession, plays: list[tuple], first_seq: int = 1) -> DataFrame:
    """Create a play log from ``(user_id, track_id, listen_time[, delivered_at])`` tuples."""
    rows = [(seq, *play, MONDAY)[:5] for seq, play in enumerate(plays, first_seq)]
    return make_table(spark, schemas.PLAY_SCHEMA, rows)


def make_catalogue(spark: SparkSession, tracks: list[tuple]) -> DataFrame:
    """Create a catalogue from ``(track_id, track_genre, artists, duration_ms, popularity)`` rows."""
    return make_table(
        spark, schemas.TRACK_SCHEMA, [(id_, "title", *rest) for id_, *rest in tracks]
    )


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return sorted row tuples, comparing float columns last to tolerate rounding error."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [column.to_pylist() for column in arrow_table.columns]
    is_float = [pa.types.is_floating(dtype) for dtype in arrow_table.schema.types]
    sort_indices = sorted(range(len(columns)), key=is_float.__getitem__)
    return sorted(
        zip(*columns), key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a 1e-9 float tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def query_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return sorted ``sql`` results, with null-free ``plays``, ``catalogue`` and ``genres`` CTEs."""
    ctes = """
        WITH plays AS (FROM streams WHERE COLUMNS(*) IS NOT NULL),
        catalogue AS (FROM tracks WHERE COLUMNS(*) IS NOT NULL),
        genres AS (SELECT DISTINCT track_id, track_genre FROM catalogue)
    """
    return sorted_rows(run_sql(ctes + sql, data_dir))


def data_files(table_dir: Path) -> set[Path]:
    """Return the part files under ``table_dir``. Spark gives each new file a unique name."""
    files = set(table_dir.rglob("part-*"))
    assert files, f"{table_dir} holds no data"
    return files


def write_landing_files(landing_dir: Path, files: dict[str, str]) -> str:
    """Write each file body to ``landing_dir``, using its key as the relative path."""
    for key, body in files.items():
        (landing_dir / key).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / key).write_bytes(body.encode())
    return str(landing_dir)
