"""Build, write and read the published genre and hourly KPI tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from playtally.concurrency import run_concurrently
from playtally.kpis.genre import (
    format_exact_genre_table,
    genre_kpis_with_decimals,
    genre_kpis,
    format_genre_table,
)
from playtally.kpis.hourly import (
    format_exact_hourly_table,
    hourly_kpis,
    format_hourly_table,
)
from playtally.scratch import materialize
from playtally.sinks.files import write_csv
from playtally.sources.csv_tables import read_csv_lossless

KPI_SCHEMAS = {
    "genre_kpis": (
        "track_genre string, listen_count bigint, avg_track_duration double, "
        "popularity_index double, track_id string"
    ),
    "hourly_kpis": (
        "hour int, unique_listeners bigint, top_artist_per_hour string, "
        "track_diversity_index double"
    ),
}


def build_kpi_tables(
    plays: DataFrame, tracks: DataFrame, play_order: Column | str | None = "seq"
) -> dict[str, DataFrame]:
    """Build ``genre_kpis`` and ``hourly_kpis`` in their published format from cleaned inputs."""
    return {
        "genre_kpis": format_genre_table(
            genre_kpis(plays, tracks, play_order=play_order)
        ),
        "hourly_kpis": format_hourly_table(hourly_kpis(plays, tracks)),
    }


def materialize_kpi_tables(
    plays: DataFrame, tracks: DataFrame, play_order: Column | str | None = "seq"
) -> dict[str, DataFrame]:
    """Materialize :func:`build_kpi_tables` so that retrying a write does not rescan the plays."""
    tables = build_kpi_tables(plays, tracks, play_order)
    return {name: materialize(df, name) for name, df in tables.items()}


@dataclass(frozen=True)
class MaterializedKpis:
    """Materialized ``genre_kpis_with_decimals`` and ``hourly_kpis``, for publishing and loading."""

    genre: DataFrame
    hourly: DataFrame

    @classmethod
    def of(cls, plays: DataFrame, tracks: DataFrame) -> MaterializedKpis:
        """Compute and materialize the KPIs from cleaned inputs."""
        genre = materialize(genre_kpis_with_decimals(plays, tracks), "genre-figures")
        return cls(genre, materialize(hourly_kpis(plays, tracks), "hourly-figures"))

    def published(self) -> dict[str, DataFrame]:
        """Return both tables unrounded, in the same format as :func:`build_kpi_tables`."""
        return {
            "genre_kpis": format_genre_table(self.genre),
            "hourly_kpis": format_hourly_table(self.hourly),
        }

    def exact(self) -> dict[str, DataFrame]:
        """Return both tables for the warehouse, with fractional KPIs as exactly rounded decimals."""
        return {
            "genre_kpis": format_exact_genre_table(self.genre),
            "hourly_kpis": format_exact_hourly_table(self.hourly),
        }


def write_kpi_tables(
    tables: Mapping[str, DataFrame], base_path: str
) -> dict[str, DataFrame]:
    """Write each table to ``base_path/<name>`` as CSV with a header; return the written copies."""
    write_tasks = {
        name: partial(write_csv, df, f"{base_path}/{name}")
        for name, df in tables.items()
    }
    return run_concurrently(tables["genre_kpis"].sparkSession, write_tasks)


def read_kpi_tables(spark: SparkSession, base_path: str) -> dict[str, DataFrame]:
    """Read the tables that :func:`write_kpi_tables` wrote under ``base_path``."""
    return {
        name: read_csv_lossless(spark, f"{base_path}/{name}", schema)
        for name, schema in KPI_SCHEMAS.items()
    }
