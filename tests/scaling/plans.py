"""Helpers for inspecting partitioning in physical plans."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def guaranteed_shuffle_partitions(plan: str, *keys: str) -> int:
    """Return the largest fixed partition count for ``keys``, or 0 if AQE may coalesce them."""
    keys_pattern = "".join(rf"{key}#\d+L?, " for key in keys)
    partition_counts = re.findall(
        rf"hashpartitioning\({keys_pattern}(\d+)\), REPARTITION_BY_NUM", plan
    )
    return max(map(int, partition_counts), default=0)
