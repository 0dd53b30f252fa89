"""Data quality jobs that run on a directory of source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playtally import schemas
from playtally.concurrency import run_concurrently
from playtally.errors import refusals_logged
from playtally.kpis.tables import build_kpi_tables, write_kpi_tables
from playtally.operators.stacking import stack
from playtally.plans import gated
from playtally.quality import (
    accounts,
    files,
    gate,
    raw_plays,
    report,
    structure,
    timeliness,
)
from playtally.scratch import scratch_dir
from playtally.sinks.files import write_parquet
from playtally.sinks.warehouse import ParquetWarehouse
from playtally.sources.tables import (
    read_numbered_table,
    read_plays,
    read_plays_and_catalogue,
    read_table,
)

_REQUIRED_COLUMNS = {
    "users": schemas.REQUIRED_USER_COLUMNS,
    "tracks": schemas.REQUIRED_TRACK_COLUMNS,
    "legacy_tracks": schemas.REQUIRED_TRACK_COLUMNS,
    "streams": schemas.REQUIRED_PLAY_COLUMNS,
    "raw_streams": schemas.REQUIRED_PLAY_COLUMNS,
}
_KEYS = {"streams": schemas.PLAY_KEY, "users": ("user_id",), "tracks": ("track_id",)}
_POLICIES = {
    "per_track": gated.standard_policy(["track_id"]),
    "per_genre": gated.standard_policy(),
}


def quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a data profile of the raw users, plays and tracks."""
    tables = {
        "users": read_table(spark, data_dir, "users"),
        "raw_streams": read_table(spark, data_dir, "raw_streams").drop("source_file"),
        "tracks": read_table(spark, data_dir, "tracks"),
    }
    return write_parquet(
        report.quality_report(tables), output or scratch_dir(spark, "report")
    )


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: gate.Limits | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the quality gate results, then write both KPI tables only if every rule passed."""
    output = output or scratch_dir(spark, "gated")
    results_df = gate.gate_verdicts(
        _kpi_sources(spark, data_dir), limits or gate.GateLimits()
    )
    results_df = write_parquet(results_df, f"{output}/verdicts")
    with refusals_logged(unless=strict):
        gate.require_gate_passed(results_df)
        write_kpi_tables(
            build_kpi_tables(*read_plays_and_catalogue(spark, data_dir)), output
        )
    return results_df


def gated_kpi_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policies: Mapping[str, gated.Policy] = _POLICIES,
    strict: bool = False,
) -> DataFrame:
    """Validate the sources, then compute and load KPIs under each policy; return the outcomes.

    Each policy writes to its own subdirectory of ``output``. With ``strict``, a validation failure
    is raised after all policies have run.
    """
    output, tables = output or scratch_dir(spark, "gated"), _kpi_sources(
        spark, data_dir
    )
    cache = gated.SharedRefreshCache(tables, policies.values())

    def refresh(policy_name: str) -> DataFrame:
        policy_dir = f"{output}/{policy_name}"
        with refusals_logged(unless=strict):
            gated.gated_refresh(
                tables,
                policies[policy_name],
                policy_dir,
                ParquetWarehouse(f"{policy_dir}/warehouse"),
                cache,
            )
        return gated.read_refresh_outcome(spark, policy_dir)

    return stack(
        run_concurrently(spark, {name: partial(refresh, name) for name in policies}),
        "policy",
    )


def _kpi_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, name)
        for name in ("users", "tracks", "streams")
    }


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the columns required by the KPIs exist and are populated in each source."""
    checks = {
        name: structure.check_required_columns(
            read_table(spark, data_dir, name), required_cols
        )
        for name, required_cols in _REQUIRED_COLUMNS.items()
    }
    return stack(checks, "table_name")


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in plays, users and tracks."""
    violations = {
        name: structure.key_violations(read_table(spark, data_dir, name), key)
        for name, key in _KEYS.items()
    }
    return stack(violations, "table_name")


def quarantine_invalid_plays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid raw plays and quarantine the rest; return the quarantined rows."""
    _, rejected_df = raw_plays.quarantine(
        read_table(spark, data_dir, "raw_streams"),
        raw_plays.play_error_conditions(),
        output or scratch_dir(spark, "screened_plays"),
    )
    return rejected_df


def strict_listen_time_parse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write raw plays from files whose timestamps all parse; return per-file validation results."""
    output = output or scratch_dir(spark, "parsed_plays")
    raw_df = read_numbered_table(spark, data_dir, "raw_streams")
    results_df = write_parquet(raw_plays.check_listen_times(raw_df), f"{output}/files")
    accepted_df = raw_plays.plays_of_accepted_files(raw_df, results_df)
    write_parquet(accepted_df.drop("row_index"), f"{output}/plays")
    return results_df


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each raw play column, per source file and overall."""
    raw_df = read_table(spark, data_dir, "raw_streams")
    return raw_plays.infer_column_types(raw_df, schemas.PLAY_KEY)


def audit_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing file's normalised header, flagging duplicate or missing columns."""
    return files.audit_headers(read_table(spark, data_dir, "stream_files"))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that were redelivered under a different name."""
    return files.resent_files(read_table(spark, data_dir, "stream_files"))


def late_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery latency and the number of plays a midnight run misses, per listen date."""
    return timeliness.late_delivery_profile(read_plays(spark, data_dir))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly volume anomalies, including outages, relative to the previous week."""
    return timeliness.hourly_volume_anomalies(read_plays(spark, data_dir))


def listener_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown listeners, plays before sign-up and accounts with no plays."""
    users = read_table(spark, data_dir, "users")
    return accounts.listener_integrity_audit(read_plays(spark, data_dir), users)
