"""Union DataFrames with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def stack(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply :func:`union_by_name`, prepending ``label_col`` with each row's source table name."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
