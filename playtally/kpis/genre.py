"""Genre-level KPIs.

The KPIs are defined on plays joined to the catalogue, where a track with m catalogue rows fans out
each of its plays into m rows. To avoid that fan-out, plays are pre-aggregated by track and the
catalogue by track and genre, so a heavily played track does not skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_multiply, when

from playtally.functions import decimals
from playtally.functions.aggregates import arg_max
from playtally.functions.tracks import engagement_score

ListenCount = Literal["squared", "squared_decimal", "plays"]

# Number of decimal places of popularity preserved in exact arithmetic.
_POPULARITY_PLACES = 18


def genre_kpis(
    plays: DataFrame,
    tracks: DataFrame,
    by: Sequence[str] = (),
    play_order: Column | str | None = "seq",
    listen_count: ListenCount = "squared",
) -> DataFrame:
    """Compute KPIs per played genre and the play columns in ``by``. Expects cleaned inputs.

    * ``joined_rows``: the genre's row count in the join.
    * ``listen_count``: the sum, over those rows, of their track's row count in the whole join.
      A track with n plays therefore adds n^2, which is how this metric has always been published.
      It is null on 64-bit overflow (about 3 billion plays of one track). ``"squared_decimal"``
      returns it as a ``decimal(38,0)``, and ``"plays"`` returns ``joined_rows`` instead.
    * ``avg_track_duration``: the mean track duration over the joined rows, in milliseconds.
    * ``popularity_index``: the sum of their engagement scores, or 0 if there are none.
    * ``track_id``: the played track with the highest score, or null if none has a score. Ties are
      broken by earliest play in ``play_order``, then by smallest id.
    """
    return genre_kpis_from_counts(
        count_track_plays(plays, by, play_order), tracks, by, listen_count
    )


def format_genre_table(kpis: DataFrame) -> DataFrame:
    """Format :func:`genre_kpis` for publishing: five columns in one partition, sorted by genre."""
    return (
        kpis.drop("joined_rows", "exact")
        .coalesce(1)
        .sortWithinPartitions("track_genre")
    )


def count_track_plays(
    plays: DataFrame, by: Sequence[str] = (), play_order: Column | str | None = "seq"
) -> DataFrame:
    """Count ``plays`` per track, with the minimum ``play_order`` as ``first_played``."""
    first_played = lit(0) if play_order is None else F.min(play_order)
    return plays.groupBy(*by, "track_id").agg(
        count("*").alias("plays"), first_played.alias("first_played")
    )


def sum_track_plays(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up the output of :func:`count_track_plays` to a coarser grain."""
    return counts.groupBy(*by, "track_id").agg(
        F.sum("plays").alias("plays"), F.min("first_played").alias("first_played")
    )


def genre_kpis_from_counts(
    counts: DataFrame,
    tracks: DataFrame,
    by: Sequence[str] = (),
    listen_count: ListenCount = "squared",
) -> DataFrame:
    """Compute :func:`genre_kpis` from the output of :func:`count_track_plays`."""
    joined = counts.join(aggregate_track_genres(tracks), "track_id")
    return joined.groupBy(*by, "track_genre").agg(*_kpi_aggregates(listen_count))


def genre_kpis_with_decimals(
    plays: DataFrame,
    tracks: DataFrame,
    play_order: Column | str | None = "seq",
    listen_count: ListenCount = "squared",
) -> DataFrame:
    """Compute :func:`genre_kpis` plus an ``exact`` struct with both fractional KPIs as decimals.

    Floating-point sums are order-dependent, so two runs of the same load can differ by 0.01 after
    rounding. These ``decimal(20,2)`` values are rounded half up from the exact results, and are
    null on overflow.
    """
    duration = col("duration_ms").cast(decimals.INTEGER_DECIMAL_TYPE)
    popularity = decimals.to_unscaled(col("popularity"), _POPULARITY_PLACES)
    is_zero_score = coalesce(engagement_score(), lit(0.0)) == 0
    unscaled_score = when(is_zero_score, 0).otherwise(
        try_multiply(duration, popularity)
    )
    track_genres = aggregate_track_genres(
        tracks.withColumn("weighted", unscaled_score),
        sums={
            "whole_duration": F.sum(duration),
            "weighted": decimals.checked_sum(col("weighted")),
        },
    )

    def checked_weighted_sum(name: str) -> Column:
        return decimals.checked_sum(try_multiply("plays", name)).alias(name)

    totals = (
        count_track_plays(plays, play_order=play_order)
        .join(track_genres, "track_id")
        .groupBy("track_genre")
        .agg(
            *_kpi_aggregates(listen_count),
            checked_weighted_sum("whole_duration"),
            checked_weighted_sum("weighted"),
        )
    )
    mean_duration = decimals.rounded_ratio(
        col("whole_duration"), col("joined_rows"), 20, 2
    )
    # score = duration * popularity / 100, so duration * popularity is the score in hundredths.
    score_hundredths = decimals.rounded_quotient(
        col("weighted"), decimals.power_of_ten(_POPULARITY_PLACES)
    )
    exact = struct(
        mean_duration.alias("avg_track_duration"),
        decimals.from_unscaled(score_hundredths, 20, 2).alias("popularity_index"),
    )
    return totals.withColumn("exact", exact).drop("whole_duration", "weighted")


def format_exact_genre_table(kpis: DataFrame) -> DataFrame:
    """Select the five published columns of :func:`genre_kpis_with_decimals`, using the decimals."""
    return kpis.select("track_genre", "listen_count", "exact.*", "track_id")


def exact_genre_kpis(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute genre KPIs from cleaned inputs and apply :func:`format_exact_genre_table`."""
    return format_exact_genre_table(genre_kpis_with_decimals(plays, tracks))


def aggregate_track_genres(
    tracks: DataFrame, by: Sequence[str] = (), sums: dict[str, Column] | None = None
) -> DataFrame:
    """Aggregate the catalogue by track and genre, giving each play's contribution to the genre.

    ``listings`` counts the track's catalogue rows in the genre; ``duration``, ``score`` and any
    extra ``sums`` are summed over those rows. ``all_listings`` counts its rows across all genres.
    """
    score = col("engagement_score")
    sums = {
        "duration": F.sum(col("duration_ms").cast("double")),
        "score": coalesce(F.sum(score), lit(0.0)),
        **(sums or {}),
    }
    return (
        tracks.withColumn("engagement_score", engagement_score())
        .groupBy(*by, "track_id", "track_genre")
        .agg(
            count("*").alias("listings"),
            F.max(score).alias("best_score"),
            *(agg_expr.alias(name) for name, agg_expr in sums.items()),
        )
        .withColumn(
            "all_listings", F.sum("listings").over(Window.partitionBy(*by, "track_id"))
        )
        .filter(col("track_genre").isNotNull())
    )


def play_weighted_sum(col_name: str) -> Column:
    """Sum a column of :func:`aggregate_track_genres`, weighted by play count."""
    return F.sum(col("plays") * col(col_name))


def joined_row_count() -> Column:
    """Count the rows that joining unaggregated plays to the catalogue would produce."""
    return play_weighted_sum("listings")


def track_listen_contribution() -> Column:
    """Return a track's contribution to a genre's published listen count, as an exact decimal."""
    plays = col("plays").cast(decimals.INTEGER_DECIMAL_TYPE)
    return plays * col("listings") * plays * col("all_listings")


def squared_listen_count() -> Column:
    """Return the published listen count; null on 64-bit overflow (~3 billion plays of a track)."""
    return F.sum(track_listen_contribution()).try_cast("bigint")


def _kpi_aggregates(listen_count: ListenCount) -> list[Column]:
    listen_count_exprs = {
        "squared": squared_listen_count(),
        "squared_decimal": F.sum(track_listen_contribution()),
        "plays": joined_row_count(),
    }
    return [
        joined_row_count().alias("joined_rows"),
        listen_count_exprs[listen_count].alias("listen_count"),
        (play_weighted_sum("duration") / joined_row_count()).alias(
            "avg_track_duration"
        ),
        play_weighted_sum("score").alias("popularity_index"),
        arg_max("track_id", "best_score", "first_played").alias("track_id"),
    ]
