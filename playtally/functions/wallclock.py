"""Date and time arithmetic on timestamps without a time zone.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert a timestamp_ntz via the session
time zone, which shifts play times when daylight saving starts. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc, window

HOUR = timedelta(hours=1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_lit(value: datetime | date | None) -> Column:
    """Return ``value`` as a timestamp_ntz literal. A date is interpreted as midnight."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def calendar_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp``."""
    return _to_column(timestamp).cast("date")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before ``timestamp``."""
    return trunc(calendar_date(timestamp), "week")


def window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the tumbling window of ``duration`` that contains ``timestamp``.

    Spark allows one time window expression per ``select`` and drops rows with a null timestamp.
    """
    return window(timestamp, f"{int(duration.total_seconds())} seconds").start


def interval_to_seconds(interval: Column) -> Column:
    """Convert the interval between two timestamps to fractional seconds."""
    return interval.cast("decimal(18,6)").cast("double")
