"""Bring a source table to the form that the KPIs read."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType

from playtally.errors import ColumnCollisionError
from playtally.functions.missing import is_null_or_nan, is_missing_text, null_if_missing
from playtally.functions.names import quoted_col, normalize_name


def normalize_names(table: DataFrame) -> DataFrame:
    """Lower-case the column names and turn spaces into underscores; fail if two then collide."""
    names = [normalize_name(name) for name in table.columns]
    uses = Counter(names)
    colliding = [name for name in table.columns if uses[normalize_name(name)] > 1]
    if colliding:
        raise ColumnCollisionError(f"column names collide once normalised: {colliding}")
    return table.toDF(*names)


def nullify_missing_tokens(table: DataFrame) -> DataFrame:
    """Replace empty text and tokens such as ``N/A`` with null, in every text column."""
    return table.withColumns(
        {name: null_if_missing(quoted_col(name)) for name in _text_columns(table)}
    )


def _text_columns(table: DataFrame) -> list[str]:
    return [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]


def is_complete(table: DataFrame, ignoring: Collection[str] = ()) -> Column:
    """Whether a row of ``table`` has a value in each column that is not in ``ignoring``."""
    filled = (
        ~is_null_or_nan(field) for field in table.schema if field.name not in ignoring
    )
    return reduce(operator.and_, filled, lit(True))


def drop_incomplete(table: DataFrame, ignoring: Collection[str] = ()) -> DataFrame:
    """Drop rows that hold null or NaN. Empty text is a value, and repeated rows stay.

    Name columns that are always filled in ``ignoring``, so that a scan need not read them.
    """
    return table.filter(is_complete(table, ignoring))


def clean_table(table: DataFrame) -> DataFrame:
    """Normalise the column names and drop rows with a null or a missing-value token anywhere."""
    table = normalize_names(table)
    has_text = (~is_missing_text(quoted_col(name)) for name in _text_columns(table))
    return table.filter(reduce(operator.and_, has_text, is_complete(table)))
