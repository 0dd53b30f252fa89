"""Query and filter the play log by delivery time."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtally.functions.wallclock import timestamp_ntz_lit


def latest_delivery(play_log: DataFrame) -> datetime | None:
    """Return the latest ``delivered_at`` across all rows, including incomplete ones."""
    return play_log.agg(F.max("delivered_at")).first()[0]


def latest_delivery_date(play_log: DataFrame) -> date | None:
    """Return the date of the :func:`latest_delivery`."""
    latest = latest_delivery(play_log)
    return latest and latest.date()


def delivered_before(cutoff_date: date) -> Column:
    """Return a filter for rows delivered before ``cutoff_date`` that supports Parquet pushdown."""
    return col("delivered_at") < timestamp_ntz_lit(cutoff_date)
