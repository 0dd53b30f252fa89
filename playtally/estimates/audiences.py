"""Approximate audience sizes from HyperLogLog (HLL) sketches.

An exact distinct count shuffles every distinct (group, listener) pair. A sketch has a fixed
size, so each task shuffles only a few kilobytes per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    trunc,
    xxhash64,
)

from playtally.catalogue.lookups import listing_counts, track_genres
from playtally.functions.wallclock import calendar_date
from playtally.operators.joins import lookup_join
from playtally.operators.plays import plays_per_track, with_hour
from playtally.scratch import materialize

# 2 ** 15 registers give a standard error of 0.6%, so a 5% error is over eight standard errors.
LG_REGISTERS = 15


def _hll_sketch(value: Column | str, lg_registers: int) -> Column:
    return hll_sketch_agg(value, lg_registers)


def _join_track_genres(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    return lookup_join(plays.drop("delivered_at"), track_genres(tracks), "track_id")


def approx_hourly_kpis(
    plays: DataFrame, tracks: DataFrame, lg_registers: int = LG_REGISTERS
) -> DataFrame:
    """Estimate unique listeners and track diversity per hour of day; ``joined_rows`` is exact."""
    # Only tracks with multiple catalogue rows change the joined row count.
    multi_listed_tracks = listing_counts(tracks).filter("listings > 1")
    # Hash the id first: HLL sketches ignore the empty string, which is a valid track id.
    track_hash = xxhash64("track_id")
    diversity = least(col("distinct_tracks") / col("joined_rows"), lit(1.0))
    plays = with_hour(plays)
    row_counts = (
        plays_per_track(plays, "hour")
        .join(multi_listed_tracks, "track_id", "left")
        .groupBy("hour")
        .agg(F.sum(col("plays") * coalesce("listings", lit(1))).alias("joined_rows"))
    )
    estimates = plays.groupBy("hour").agg(
        hll_sketch_estimate(_hll_sketch("user_id", lg_registers)).alias(
            "unique_listeners"
        ),
        hll_sketch_estimate(_hll_sketch(track_hash, lg_registers)).alias(
            "distinct_tracks"
        ),
    )
    return row_counts.join(estimates, "hour").withColumn(
        "track_diversity_index", diversity
    )


def daily_genre_audiences(
    plays: DataFrame, tracks: DataFrame, lg_registers: int = LG_REGISTERS
) -> DataFrame:
    """Compute the ``plays`` count and a bounded-size ``audience`` sketch per genre and date."""
    return (
        _join_track_genres(plays, tracks)
        .groupBy("track_genre", calendar_date("listen_time").alias("listen_date"))
        .agg(
            count("*").alias("plays"),
            _hll_sketch("user_id", lg_registers).alias("audience"),
        )
    )


def reach_rollup(daily_audiences: DataFrame) -> DataFrame:
    """Roll up daily aggregates to genre plays and estimated listeners per day, week and month."""
    day = col("listen_date")
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return (
        daily_audiences.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("track_genre", "grain", "period_start")
        .agg(
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("audience")).alias("listeners"),
        )
    )


def genre_audience_overlap(
    plays: DataFrame, tracks: DataFrame, lg_registers: int = LG_REGISTERS
) -> DataFrame:
    """Estimate the size of the audience union and intersection for each pair of genres.

    Avoids a self-join on listener by aggregating each genre to one sketch and pairing the
    sketches. The intersection follows from inclusion-exclusion: both sizes minus the union size.
    """
    audiences = materialize(
        _join_track_genres(plays, tracks)
        .groupBy("track_genre")
        .agg(_hll_sketch("user_id", lg_registers).alias("audience"))
        .withColumn("size", hll_sketch_estimate("audience"))
        .withColumn("number", row_number().over(Window.orderBy("track_genre"))),
        "genre-audiences",
    )
    genres_a = audiences.toDF("genre_a", "audience_a", "size_a", "number_a")
    genres_b = audiences.toDF("genre_b", "audience_b", "size_b", "number_b").filter(
        "number_b > 1"
    )
    union_size = col("either_listeners")
    uncapped_intersection = greatest(col("size_a") + col("size_b") - union_size, lit(0))
    intersection_size = least(uncapped_intersection, "size_a", "size_b", union_size)
    return (
        genres_b.withColumn("number_a", explode(sequence(lit(1), col("number_b") - 1)))
        .join(genres_a, "number_a")
        .withColumn(
            "either_listeners",
            hll_sketch_estimate(hll_union("audience_a", "audience_b")),
        )
        .select(
            "genre_a",
            "genre_b",
            union_size,
            intersection_size.alias("shared_listeners"),
        )
        .withColumn("overlap", col("shared_listeners") / union_size)
    )
