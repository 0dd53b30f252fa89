"""Missing-value detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when
from pyspark.sql.types import DoubleType, FloatType, StructField

from playtally.functions.names import quoted_col

# CSV values treated as missing: the empty string and pandas' default NA markers.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing_text(text: Column) -> Column:
    """Return whether ``text`` is null or exactly matches a missing-value token."""
    return text.isNull() | text.isin(*MISSING_TOKENS)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def is_null_or_nan(field: StructField) -> Column:
    """Return whether the value is null or, for floating-point columns, NaN."""
    value = quoted_col(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return value.isNull() | isnan(value)
    return value.isNull()
