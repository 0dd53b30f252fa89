"""Active listener and cohort retention metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lit,
    sequence,
    when,
)

from playtally.functions.wallclock import calendar_date, week_start


def rolling_active_listeners(
    plays: DataFrame, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct listeners over trailing ``windows`` (in days) for each date with plays.

    A listener is counted on their first active day in a window, i.e. the one whose previous active
    day falls outside it. Active days can therefore be pre-aggregated by the gap to the previous
    one, and only those counts, rather than individual listeners, are exploded over later dates.
    ``stickiness`` is the listener count of the shortest window divided by that of the longest.
    """
    shortest, longest = min(windows), max(windows)
    previous_day = lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    gap_days, age_days = col("pause"), col("age")
    gap_counts = (
        plays.select("user_id", calendar_date("listen_time").alias("day"))
        .distinct()
        .withColumn("pause", datediff("day", previous_day))
        .groupBy(
            "day", when(gap_days > longest, longest).otherwise(gap_days).alias("pause")
        )
        .count()
    )

    def count_listeners(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def is_first_in_window(days: int) -> Column:
        return (age_days < days) & (gap_days.isNull() | (age_days + gap_days >= days))

    return (
        gap_counts.withColumn("age", explode(sequence(lit(0), lit(longest - 1))))
        .groupBy(date_add("day", age_days).alias("listen_date"))
        .agg(
            *(
                count_listeners(is_first_in_window(n)).alias(f"listeners_{n}d")
                for n in windows
            ),
            count_listeners((age_days == 0) & gap_days.isNull()).alias("new_listeners"),
            bool_or(age_days == 0).alias("has_plays"),
        )
        .filter("has_plays")
        .drop("has_plays")
        .withColumn(
            "stickiness", col(f"listeners_{shortest}d") / col(f"listeners_{longest}d")
        )
    )


def signup_cohort_retention(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that is active in each week since sign-up.

    Plays before sign-up are excluded. A week contains a qualifying play if and only if its last
    play qualifies, so plays are aggregated to one row per listener and week before the join.
    """
    accounts = users.filter(col("created_at").isNotNull()).select(
        "user_id", "created_at", week_start("created_at").alias("cohort_week")
    )
    cohort_sizes = accounts.groupBy("cohort_week").agg(count("*").alias("cohort_size"))
    week_number = (datediff("week", "cohort_week") / 7).cast("int")
    active_counts = (
        plays.groupBy("user_id", week_start("listen_time").alias("week"))
        .agg(F.max("listen_time").alias("last_play"))
        .join(accounts, "user_id")
        .filter("last_play >= created_at")
        .groupBy("cohort_week", week_number.alias("week_number"))
        .agg(count("*").alias("active_listeners"))
    )
    return active_counts.join(cohort_sizes, "cohort_week").select(
        "cohort_week",
        "week_number",
        "cohort_size",
        "active_listeners",
        (col("active_listeners") / col("cohort_size")).alias("retention"),
    )
