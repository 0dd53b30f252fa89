"""Helpers for holdout periods, which end at the latest play and are excluded from training."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from playtally.functions.wallclock import calendar_date


def last_listen_date(plays: DataFrame) -> date | None:
    """Return the latest play date, which ends the holdout period, or None if there are no plays."""
    return plays.agg(calendar_date(F.max("listen_time"))).first()[0]


def days_before(last_date: date | None) -> Column:
    """Return the number of calendar days from a play to ``last_date`` (0 on that date)."""
    return datediff(lit(last_date).cast("date"), calendar_date("listen_time"))
