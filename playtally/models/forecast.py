"""Forecast hourly unique listeners for one week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_sub,
    floor,
    hour,
    lit,
    pmod,
    try_divide,
    weekday,
    when,
)

from playtally.models.holdout import days_before, last_listen_date

_BASELINE_WEEKS = 4


def forecast_hourly_listeners(
    plays: DataFrame, half_life_weeks: float = 12
) -> DataFrame:
    """Return actual listeners, a ``baseline`` and a ``forecast`` for each hour of the last 7 days.

    The baseline is the mean for that hour over the previous four weeks. The forecast is the
    average total for that day of the week, multiplied by the hourly profile of all earlier weekdays
    or weekend days. Pooling days for the profile removes most of the hourly noise. All history is
    used, with exponential decay set by ``half_life_weeks``, so bad timestamps from 1970 have
    negligible weight. Neither estimate uses data from the test week.
    """
    last_date = last_listen_date(plays)
    age = col("age")
    hourly_listeners = (
        plays.withColumn("age", days_before(last_date))
        .groupBy(age, hour("listen_time").alias("hour"))
        .agg(count_distinct("user_id").alias("listeners"))
    )
    zero_filled_week = plays.sparkSession.range(
        0, 7 if last_date else 0, numPartitions=1
    ).selectExpr("int(id) AS age", "explode(sequence(0, 23)) AS hour", "0 AS listeners")

    weeks_ago = floor(age / 7)
    decay_weight = when(weeks_ago > 0, F.pow(0.5, weeks_ago / half_life_weeks))

    def listeners_in_weeks(first: int, last: int) -> Column:
        return when(weeks_ago.between(first, last), col("listeners"))

    test_week_date = date_sub(lit(last_date).cast("date"), pmod(age, lit(7)))
    test_week = (
        hourly_listeners.unionByName(zero_filled_week)
        .groupBy(test_week_date.alias("listen_date"), "hour")
        .agg(
            F.sum(listeners_in_weeks(0, 0)).alias("unique_listeners"),
            F.sum(listeners_in_weeks(1, _BASELINE_WEEKS)).alias("recent"),
            F.sum(decay_weight * col("listeners")).alias("past"),
            F.sum(decay_weight).alias("weeks_seen"),
        )
        .withColumn("weekend", weekday("listen_date") >= 5)
    )

    def sum_over(column: str, *partition_cols: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*partition_cols))

    # Normalise by observed weeks only, so that weeks before the log began do not lower the level.
    observed_weeks = F.max("weeks_seen").over(Window.partitionBy("listen_date"))
    daily_level = try_divide(sum_over("past", "listen_date"), observed_weeks)
    hourly_profile = try_divide(
        sum_over("past", "weekend", "hour"), sum_over("past", "weekend")
    )
    baseline = sum_over("recent", "hour") / (7 * _BASELINE_WEEKS)
    # Only 168 rows remain, and a single partition avoids a separate shuffle for each window.
    return (
        test_week.repartition(1)
        .select(
            "listen_date",
            "hour",
            "unique_listeners",
            baseline.alias("baseline"),
            (daily_level * hourly_profile).alias("forecast"),
        )
        .fillna(0.0, ["baseline", "forecast"])
    )
