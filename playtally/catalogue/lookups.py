"""Catalogue lookup tables, deduplicated to avoid accidental fan-out when joined to plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, explode

from playtally.functions.tracks import split_artist_credits


def listing_counts(tracks: DataFrame, *attributes: str) -> DataFrame:
    """Count catalogue rows as ``listings``, grouped by track and ``attributes``."""
    return tracks.groupBy("track_id", *attributes).agg(count("*").alias("listings"))


def track_genres(tracks: DataFrame) -> DataFrame:
    """Return the distinct ``(track_id, track_genre)`` pairs."""
    return tracks.select("track_id", "track_genre").distinct()


def track_genre_lists(tracks: DataFrame) -> DataFrame:
    """Collect each track's distinct ``genres``. Only a few dozen exist, so arrays stay small."""
    return tracks.groupBy("track_id").agg(collect_set("track_genre").alias("genres"))


def track_artists(tracks: DataFrame) -> DataFrame:
    """Explode artist credits into distinct ``(track_id, artist)`` pairs."""
    return tracks.select(
        "track_id", explode(split_artist_credits()).alias("artist")
    ).distinct()
