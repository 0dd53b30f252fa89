"""Structural checks on a table: required columns and key constraints."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from playtally.errors import UnusableInputError
from playtally.functions.names import normalize_name
from playtally.operators.cleaning import normalize_names


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Return the ``required`` columns missing from ``df`` after normalising its column names."""
    present = set(map(normalize_name, df.columns))
    return [name for name in required if name not in present]


def require_columns(name: str, df: DataFrame, required: Sequence[str]) -> None:
    """Raise ``UnusableInputError`` if any of the ``required`` columns is missing."""
    if missing := missing_columns(df, required):
        raise UnusableInputError(f"{name} lacks the columns {missing}")


def require_rows(name: str, df: DataFrame) -> None:
    """Raise ``UnusableInputError`` if the table is empty."""
    # isEmpty() runs a task on every split, while take() stops once it has a row.
    if not df.select().take(1):
        raise UnusableInputError(f"{name} is empty")


def check_required_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Report the presence, data type and non-null count of each required column."""
    df = normalize_names(df)
    dtypes = dict(df.dtypes)

    def check_column(name: str) -> Column:
        non_null_count = count(name) if name in dtypes else lit(None).cast("bigint")
        return struct(
            lit(name).alias("column_name"),
            lit(name in dtypes).alias("present"),
            lit(dtypes.get(name)).cast("string").alias("data_type"),
            non_null_count.alias("filled_rows"),
            count("*").alias("n_rows"),
        )

    results = array(*map(check_column, required))
    return df.agg(results.alias("findings")).select(inline("findings"))


def key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each key that contains a null or is duplicated, with its row count."""
    has_null = reduce(operator.or_, (col(column).isNull() for column in key_columns))
    violation = when(has_null, "null_key").when(count("*") > 1, "duplicate_key")
    return (
        df.groupBy(*key_columns)
        .agg(violation.alias("violation"), count("*").alias("n_rows"))
        .filter(col("violation").isNotNull())
    )
