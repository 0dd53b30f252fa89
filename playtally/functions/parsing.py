"""Strict parsing of numbers, ids and timestamps from strings.

Spark's casts are too lenient for these feeds: ``42d`` and ``NaN`` become doubles, and a bare
date becomes a timestamp. Each parser therefore validates the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    left,
    length,
    lit,
    raise_error,
    struct,
    substring,
    substring_index,
    to_json,
    when,
)

NUMERIC_ID = r"\A\p{N}+\z"

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_NUMBER = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

# An ISO timestamp with optional fractional seconds and an optional UTC offset.
_ISO_TIME = (
    r"\A(?!0000)\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
_OFFSET_LENGTH = len("+02:00")

# Types for schema inference, narrowest first. Each can represent every value of the earlier ones.
TEXT_TYPES = ("void", "bigint", "double", "string")


def to_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a bigint; return null for anything else."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def to_number(value: Column) -> Column:
    """Parse a finite double with optional sign, exponent and outer spaces, or return null."""
    text = value.cast("string")
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def is_valid_id(value: Column, pattern: str = NUMERIC_ID) -> Column:
    """Return whether the id matches ``pattern``, which by default allows only Unicode numerals."""
    return coalesce(value.cast("string").rlike(pattern), lit(False))


def try_parse_timestamp_ntz(value: Column, time_format: str | None = None) -> Column:
    """Parse ``value`` as a timestamp_ntz, returning null if it is not a valid date and time.

    Without a ``time_format`` the input must be ``yyyy-MM-dd HH:mm:ss``. A ``T`` may replace the
    space, and fractional seconds and a UTC offset may follow. The offset is ignored because the
    KPIs use the listener's local hour.
    """
    text = value.cast("string")
    if time_format:
        # Of Spark's lenient parsers, only the file format parsers bypass the session time zone.
        record = to_json(struct(text.alias("time")))
        return from_json(
            record, "time timestamp_ntz", {"timestampNTZFormat": time_format}
        ).time
    has_offset = substring(text, -_OFFSET_LENGTH, 1).isin("+", "-")
    without_offset = left(text, length(text) - _OFFSET_LENGTH)
    local_time = when(has_offset, without_offset).otherwise(
        substring_index(text, "Z", 1)
    )
    return when(text.rlike(_ISO_TIME), local_time.try_cast("timestamp_ntz"))


def parse_timestamp_ntz(value: Column, time_format: str | None = None) -> Column:
    """Parse like :func:`try_parse_timestamp_ntz`, but fail the job on an invalid non-null value."""
    error_message = concat(lit("not a date and time: "), value.cast("string"))
    return coalesce(
        try_parse_timestamp_ntz(value, time_format),
        when(value.isNotNull(), raise_error(error_message)),
    )


def narrowest_type(text: Column) -> Column:
    """Return the index in ``TEXT_TYPES`` of the narrowest type that can represent ``text``.

    Take the maximum over all rows to infer the type of a column.
    """
    return (
        when(text.isNull(), 0)
        .when(to_integer(text).isNotNull(), 1)
        .when(to_number(text).isNotNull(), 2)
        .otherwise(3)
    )
