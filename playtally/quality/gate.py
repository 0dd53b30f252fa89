"""Data quality gate that validates the raw sources before a run writes KPIs."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    flatten,
    floor,
    inline,
    lit,
    struct,
    when,
)

from playtally.errors import GateClosedError
from playtally.functions.names import quoted_col
from playtally.functions.parsing import is_valid_id
from playtally.operators.cleaning import is_complete
from playtally.operators.stacking import stack, union_by_name
from playtally.schemas import PLAY_KEY

_PRIMARY_KEYS = {"users": ("user_id",), "tracks": ("track_id",), "streams": ("seq",)}


@dataclass(frozen=True)
class GateLimits:
    """The maximum fraction of rows allowed to violate each rule. An empty table always fails.

    ``key`` overrides the table's default primary key, e.g. ``("track_id", "track_genre")`` for a
    catalogue with one row per track and genre.
    """

    incomplete_rows: float = 0.05
    duplicate_rows: float = 0.05
    primary_key: float = 0.0
    invalid_ids: float = 0.05
    key: Sequence[str] = ()


# Either one set of limits for all tables, or per-table overrides of the defaults.
Limits = GateLimits | Mapping[str, GateLimits]


def allowance(n_rows: Column, max_fraction: float) -> Column:
    """Return ``floor(n_rows * max_fraction)``, using decimals to avoid floating-point error."""
    return floor(n_rows * Decimal(str(max_fraction))).cast("bigint")


def gate_verdicts(tables: Mapping[str, DataFrame], limits: Limits) -> DataFrame:
    """Return one validation result per rule for each of ``users``, ``tracks`` and ``streams``.

    ``passed`` is true if a rule's ``violations`` do not exceed ``allowed``. ``gate_open`` is
    repeated on every row and is true if all rules passed.
    """
    table_limits = {
        name: (
            limits if isinstance(limits, GateLimits) else limits.get(name, GateLimits())
        )
        for name in tables
    }
    counts_df = stack(
        {
            name: _count_violations(name, tables[name], table_limits[name])
            for name in tables
        },
        "table_name",
    )
    n_rows = F.sum("n_rows")
    violations = {
        "not_empty": (n_rows == 0).cast("bigint"),
        "incomplete_rows": F.sum("incomplete_rows"),
        "duplicate_rows": n_rows - F.sum("distinct_rows"),
        "primary_key": n_rows - F.sum("distinct_keys"),
        "invalid_ids": F.sum("invalid_ids"),
    }

    def evaluate_rule(rule: str) -> Column:
        thresholds = {
            name: allowance(n_rows, getattr(table_limits[name], rule, 0))
            for name in tables
        }
        allowed = coalesce(
            *(when(col("table_name") == name, thresholds[name]) for name in tables)
        )
        return struct(
            "table_name",
            lit(rule).alias("rule_name"),
            n_rows.alias("n_rows"),
            violations[rule].alias("violations"),
            allowed.alias("allowed"),
            (violations[rule] <= allowed).alias("passed"),
        )

    return (
        counts_df.groupBy("table_name")
        .agg(array(*map(evaluate_rule, violations)).alias("verdicts"))
        .agg(flatten(collect_list("verdicts")).alias("verdicts"))
        .select(inline("verdicts"), array_min("verdicts.passed").alias("gate_open"))
    )


def _count_violations(table_name: str, df: DataFrame, limits: GateLimits) -> DataFrame:
    """Return two rows: one with row-level quality counts and one with the distinct key count."""
    dedup_cols = PLAY_KEY if table_name == "streams" else df.columns
    id_checks = [
        is_valid_id(col(column))
        for column in ("user_id", "track_id")
        if column in dedup_cols
    ]
    counts = {
        "n_rows": F.count("*"),
        "incomplete_rows": count_if(~is_complete(df)),
        "invalid_ids": count_if(~reduce(operator.and_, id_checks)),
    }
    row_counts_df = (
        df.groupBy(*map(quoted_col, dedup_cols))
        .agg(*(count.alias(metric) for metric, count in counts.items()))
        .agg(
            F.count("*").alias("distinct_rows"),
            *(coalesce(F.sum(metric), lit(0)).alias(metric) for metric in counts),
        )
    )
    distinct_keys = count_distinct(*(limits.key or _PRIMARY_KEYS[table_name]))
    return union_by_name([row_counts_df, df.agg(distinct_keys.alias("distinct_keys"))])


def require_gate_passed(results_df: DataFrame) -> None:
    """Raise ``GateClosedError`` listing the failed rules, if there are any."""
    failures = (
        results_df.filter("NOT passed").select("table_name", "rule_name").collect()
    )
    if failures:
        raise GateClosedError(map(tuple, failures))
