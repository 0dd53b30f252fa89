"""Aggregate functions with deterministic tie-breaking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, min_by, struct, when


def arg_max(value_col: str, metric_col: str, *tie_breakers: str) -> Column:
    """Return the ``value_col`` with the highest ``metric_col``, ignoring rows where either is null.

    Ties are broken by ``tie_breakers`` and then by ``value_col``, in ascending order.
    """
    is_eligible = col(value_col).isNotNull() & col(metric_col).isNotNull()
    sort_key = struct(-col(metric_col), *tie_breakers, value_col)
    return min_by(value_col, when(is_eligible, sort_key))
