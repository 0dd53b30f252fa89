"""Listening summaries per listener or session: play count, distinct tracks and top genre."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    posexplode_outer,
    sort_array,
    when,
)

from playtally.catalogue.lookups import track_genre_lists
from playtally.functions.aggregates import arg_max
from playtally.operators.joins import lookup_join
from playtally.operators.skew import KeySkewStats
from playtally.operators.spans import covering_span


def summarize_listening(
    spans: DataFrame,
    by: Sequence[str],
    tracks: DataFrame,
    skew_of: DataFrame | KeySkewStats,
) -> DataFrame:
    """Aggregate single-track spans into each group's span, ``distinct_tracks`` and ``top_genre``.

    A play counts towards every genre of its track, but only once towards the totals. The top
    genre is null if none of the group's tracks are in the catalogue.
    """
    per_track = spans.groupBy(*by, "track_id").agg(*covering_span())
    with_genres = lookup_join(
        per_track, track_genre_lists(tracks), "track_id", "left", skew_of
    )
    return _summarize_tracks(_explode_genres(with_genres), by)


def summarize_with_genres(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like :func:`summarize_listening`, but for spans that already have a ``genres`` column.

    No shuffle is needed if ``spans`` is partitioned by one of the ``by`` columns.
    """
    grouped = _explode_genres(spans).groupBy(
        *by, "track_id", "nth_genre", "track_genre"
    )
    return _summarize_tracks(grouped.agg(*covering_span()), by)


def _explode_genres(spans: DataFrame) -> DataFrame:
    genres = posexplode_outer(sort_array("genres"))
    return spans.select("*", genres.alias("nth_genre", "track_genre"))


def _summarize_tracks(per_genre: DataFrame, by: Sequence[str]) -> DataFrame:
    is_first_genre = coalesce("nth_genre", lit(0)) == 0
    count_cols = {
        "genre_plays": col("plays"),
        "plays": when(is_first_genre, col("plays")),
    }
    return (
        per_genre.withColumns(count_cols)
        .groupBy(*by, "track_genre")
        .agg(
            *covering_span(),
            count_if(is_first_genre).alias("distinct_tracks"),
            F.sum("genre_plays").alias("genre_plays"),
        )
        .groupBy(*by)
        .agg(
            *covering_span(),
            F.sum("distinct_tracks").alias("distinct_tracks"),
            arg_max("track_genre", "genre_plays").alias("top_genre"),
        )
    )
