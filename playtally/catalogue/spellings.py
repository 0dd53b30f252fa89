"""Detect track ids and genres that fail to match only because of formatting differences.

The KPIs use exact string matching. These reports quantify the impact and show what to fix
upstream; they do not modify any data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    trim,
)

from playtally.catalogue.lookups import track_genres
from playtally.functions.aggregates import arg_max
from playtally.operators.joins import lookup_join
from playtally.operators.plays import plays_per_track

# Numeric id (group 1) with optional surrounding spaces, prefix (e.g. "track:"), leading zeros
# and trailing ".0".
_NUMERIC_ID_VARIANT_PATTERN = r"\A *(?:[A-Za-z]+:)?0*([1-9][0-9]*|0)(?:\.0+)? *\z"


def recoverable_track_ids(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return unmatched played ids that normalize to a ``catalogue_id``, with their play counts."""
    known_ids = tracks.select("track_id").distinct()
    candidates = (
        plays_per_track(plays)
        .withColumn(
            "catalogue_id", regexp_extract("track_id", _NUMERIC_ID_VARIANT_PATTERN, 1)
        )
        .filter("catalogue_id NOT IN ('', track_id)")
        .join(known_ids, "track_id", "left_anti")
    )
    matched = lookup_join(
        candidates, known_ids.toDF("catalogue_id"), "catalogue_id", "left_semi"
    )
    return matched.select("track_id", "catalogue_id", "plays")


def genre_spelling_variants(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return genres that differ from their canonical ``main_spelling`` only in case or spacing.

    Each variant gets its own KPI row, so its ``tracks`` and ``plays`` are missing from the
    canonical row. The canonical spelling has the most tracks, with ties going to the smallest.
    """
    normalized = lower(trim(regexp_replace("track_genre", " +", " ")))
    main_spelling = arg_max("track_genre", "tracks").over(
        Window.partitionBy(normalized)
    )
    return (
        track_genres(tracks)
        .join(plays_per_track(plays), "track_id", "left")
        .groupBy("track_genre")
        .agg(
            count("*").alias("tracks"), coalesce(F.sum("plays"), lit(0)).alias("plays")
        )
        .select("track_genre", main_spelling.alias("main_spelling"), "tracks", "plays")
        .filter("track_genre != main_spelling")
    )
