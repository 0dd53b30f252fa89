"""Derived columns for the track catalogue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    split,
    transform,
    trim,
)

from playtally.functions.parsing import to_number


def engagement_score(
    duration_col: str = "duration_ms", popularity_col: str = "popularity"
) -> Column:
    """Return duration weighted by popularity percentage, or null if popularity is not numeric."""
    return col(duration_col) * to_number(col(popularity_col)) / 100


def split_artist_credits(artists_col: str = "artists") -> Column:
    """Split an artist credit such as ``Ann; Bob`` into distinct, trimmed, non-empty names."""
    names = transform(split(artists_col, ";"), lambda name: trim(name))
    return array_distinct(array_remove(names, ""))
