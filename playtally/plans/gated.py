"""Validate sources against per-table keys and thresholds, then compute and load KPIs in one run."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    when,
)

from playtally.errors import GateClosedError
from playtally.kpis.tables import MaterializedKpis, read_kpi_tables, write_kpi_tables
from playtally.operators.cleaning import (
    clean_table,
    is_complete,
    nullify_missing_tokens,
)
from playtally.operators.stacking import stack
from playtally.quality.gate import allowance
from playtally.schemas import PLAY_KEY
from playtally.scratch import materialize
from playtally.sinks import warehouse
from playtally.sinks.files import write_parquet


@dataclass(frozen=True)
class TableRules:
    """A table's ``key`` and its maximum fractions of incomplete rows and duplicate keys."""

    key: Sequence[str]
    incomplete_rows: float = 0.15
    repeated_keys: float = 0.05


Policy = Mapping[str, TableRules]


def standard_policy(track_key: Sequence[str] = ("track_id", "track_genre")) -> Policy:
    """Return the default policy: unique user IDs, and few duplicate keys in tracks and plays."""
    return {
        "users": TableRules(("user_id",), repeated_keys=0),
        "tracks": TableRules(track_key),
        "streams": TableRules(PLAY_KEY),
    }


class SharedRefreshCache:
    """Validation results and KPIs shared by refreshes of the same ``tables`` across ``policies``."""

    def __init__(self, tables: Mapping[str, DataFrame], policies: Iterable[Policy]):
        self._tables = tables
        self._checks: list[tuple[str, TableRules]] = []
        for policy in policies:
            self._checks += [
                check for check in policy.items() if check not in self._checks
            ]
        results_by_check = {
            str(check_id): _validate_tables(tables, {name: rules})
            for check_id, (name, rules) in enumerate(self._checks)
        }
        # Use a single plan so checks that differ only in thresholds also share a scan and shuffle.
        self._judged = materialize(stack(results_by_check, "check"), "verdicts")
        self._figures: MaterializedKpis | None = None
        self._lock = Lock()

    def verdicts(self, policy: Policy) -> DataFrame:
        """Return the per-table validation results for one of the cached policies."""
        check_ids = [str(self._checks.index(check)) for check in policy.items()]
        return self._judged.filter(col("check").isin(check_ids)).drop("check")

    def figures(self) -> MaterializedKpis:
        """Return the policy-independent KPIs, computing them on first access."""
        with self._lock:
            if self._figures is None:
                self._figures = _compute_cleaned_kpis(self._tables)
            return self._figures


def gated_refresh(
    tables: Mapping[str, DataFrame],
    policy: Policy,
    output: str,
    target: warehouse.Warehouse,
    cache: SharedRefreshCache | None = None,
) -> dict[str, DataFrame]:
    """Write validation results and both KPI tables to ``output``; append the KPIs to ``target``.

    If a table fails validation, raises ``GateClosedError`` after writing ``output/verdicts``,
    leaving existing KPI tables and warehouse loads unchanged. To refresh the same tables under
    several policies, pass the same ``cache`` to every call.
    """
    validation_df = (
        cache.verdicts(policy) if cache else _validate_tables(tables, policy)
    )
    results_df = write_parquet(validation_df, f"{output}/verdicts")
    if failures := results_df.select("table_name", explode("failed_rules")).collect():
        raise GateClosedError(map(tuple, failures))

    materialized_kpis = cache.figures() if cache else _compute_cleaned_kpis(tables)
    kpis = write_kpi_tables(materialized_kpis.published(), output)
    loads = dict(
        zip(
            (warehouse.GENRE_TABLE, warehouse.HOURLY_TABLE),
            materialized_kpis.exact().values(),
        )
    )
    for table, df in loads.items():
        warehouse.require_fit(table, df)
    for table, df in loads.items():
        warehouse.append_typed(target, table, df)
    return kpis


def read_refresh_outcome(spark: SparkSession, output: str) -> DataFrame:
    """Read the last run's validation results, adding ``gate_open`` and its KPI output counts."""
    results_df = spark.read.parquet(f"{output}/verdicts").drop("failed_rules")
    gate_passed = results_df.filter("NOT passed").isEmpty()
    metrics = {"genre_rows": 0, "hourly_rows": 0, "total_listen_count": 0}
    if gate_passed:
        kpis = read_kpi_tables(spark, output)
        genre_rows, listen_count = (
            kpis["genre_kpis"].agg(count("*"), F.sum("listen_count")).first()
        )
        metrics = dict(
            zip(metrics, (genre_rows, kpis["hourly_kpis"].count(), listen_count or 0))
        )
    metric_cols = {name: lit(value).cast("bigint") for name, value in metrics.items()}
    return results_df.withColumns({"gate_open": lit(gate_passed), **metric_cols})


def _compute_cleaned_kpis(tables: Mapping[str, DataFrame]) -> MaterializedKpis:
    return MaterializedKpis.of(
        clean_table(tables["streams"]), clean_table(tables["tracks"])
    )


def _validate_tables(tables: Mapping[str, DataFrame], policy: Policy) -> DataFrame:
    results_by_table = {
        name: _validate_table(tables[name], rules) for name, rules in policy.items()
    }
    return stack(results_by_table, "table_name")


def _validate_table(df: DataFrame, rules: TableRules) -> DataFrame:
    """Validate a table in a single scan and return one summary row.

    Tokens such as ``N/A`` count as missing. Only complete rows are checked for duplicate keys.
    """
    df = nullify_missing_tokens(df)
    is_complete_row = is_complete(df)
    n_rows = col("n_rows")
    failure_conditions = {
        "not_empty": n_rows == 0,
        "incomplete_rows": col("incomplete_rows")
        > allowance(n_rows, rules.incomplete_rows),
        "repeated_keys": col("repeated_keys") > allowance(n_rows, rules.repeated_keys),
    }
    return (
        df.groupBy(*rules.key)
        .agg(count("*").alias("rows"), count_if(is_complete_row).alias("complete"))
        .agg(
            F.sum("rows").alias("n_rows"),
            F.sum(col("rows") - col("complete")).alias("incomplete_rows"),
            F.sum(greatest(col("complete") - 1, lit(0))).alias("repeated_keys"),
        )
        .fillna(0)
        .withColumn("passed", ~greatest(*failure_conditions.values()))
        .withColumn(
            "failed_rules",
            array_compact(
                array(*map(when, failure_conditions.values(), failure_conditions))
            ),
        )
    )
