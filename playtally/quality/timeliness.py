"""Checks for late-arriving plays and volume anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    sort_array,
    when,
)

from playtally.functions.wallclock import (
    HOUR,
    calendar_date,
    interval_to_seconds,
    window_start,
)
from playtally.operators.quantiles import weighted_percentiles
from playtally.scratch import materialize

_LAG_BUCKET_SECONDS = (128, 0.125)
_BASELINE_DAYS = 7


def late_delivery_profile(plays: DataFrame) -> DataFrame:
    """Summarise delivery lag per listen date, with exact percentiles in seconds.

    ``clock_ahead`` counts plays delivered before their event time (clock skew), and
    ``after_midnight`` counts those that an end-of-day run would miss.
    """
    listen_date = calendar_date("listen_time")
    lag = col("lag")
    play_count = col("plays")
    lag_interval = col("delivered_at") - col("listen_time")
    lags = materialize(
        plays.groupBy(listen_date.alias("listen_date"), lag_interval.alias("lag"))
        .agg(
            count("*").alias("plays"),
            count_if(calendar_date("delivered_at") > listen_date).alias(
                "after_midnight"
            ),
        )
        .withColumn("lag", interval_to_seconds(lag)),
        "lags",
    )
    totals = lags.groupBy("listen_date").agg(
        F.sum(play_count).alias("plays"),
        F.sum(when(lag < 0, play_count).otherwise(0)).alias("clock_ahead"),
        F.sum("after_midnight").alias("after_midnight"),
        F.max(lag).alias("max_lag"),
    )
    percentiles = (
        weighted_percentiles(
            lags, "listen_date", "lag", "plays", (50, 95), _LAG_BUCKET_SECONDS
        )
        .groupBy("listen_date")
        .agg(
            min_by(lag, "pct").alias("median_lag"), max_by(lag, "pct").alias("p95_lag")
        )
    )
    return totals.join(percentiles, "listen_date").select(
        "listen_date",
        "plays",
        "clock_ahead",
        "after_midnight",
        "median_lag",
        "p95_lag",
        "max_lag",
    )


def hourly_volume_anomalies(plays: DataFrame, factor: int = 2) -> DataFrame:
    """Compare each hour's play count with the median for that hour over the previous seven days.

    An hour is a ``drop`` or a ``spike`` if it differs from the baseline by more than ``factor``
    times. Each count is exploded forward to the hours whose baseline includes it. This gives a row
    to hours lost in an outage without generating a full time spine, which an outlier such as a
    play dated 1970 would make huge.
    """
    hours = plays.select(window_start("listen_time", HOUR).alias("hour_start"))
    volumes = materialize(hours.groupBy("hour_start").count(), "hourly-volumes")
    latest_hour = volumes.select(F.max("hour_start")).scalar()
    days_ahead = col("days_ahead")
    play_count = col("count")
    prior_counts_desc = sort_array(
        collect_list(when(days_ahead > 0, play_count)), asc=False
    )
    volume = col("plays")
    baseline = col("baseline")
    return (
        volumes.withColumn("days_ahead", explode(lit(list(range(_BASELINE_DAYS + 1)))))
        .withColumn("hour_start", col("hour_start") + make_dt_interval(days_ahead))
        .filter(col("hour_start") <= latest_hour)
        .groupBy("hour_start")
        .agg(
            F.sum(when(days_ahead == 0, play_count).otherwise(0)).alias("plays"),
            coalesce(get(prior_counts_desc, _BASELINE_DAYS // 2), lit(0)).alias(
                "baseline"
            ),
        )
        .filter("plays > 0 OR baseline > 0")
        .withColumn(
            "status",
            when(baseline == 0, "no_baseline")
            .when(volume * factor < baseline, "drop")
            .when(volume > baseline * factor, "spike")
            .otherwise("normal"),
        )
    )
