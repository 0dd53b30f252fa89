"""The enriched play-level table on which the genre and hourly KPIs are defined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, hour, lit

from playtally.catalogue.lookups import listing_counts
from playtally.functions.parsing import to_number
from playtally.functions.tracks import engagement_score
from playtally.operators.joins import lookup_join
from playtally.operators.skew import KeySkewStats
from playtally.scratch import materialize

_TRACK_ATTRIBUTES = (
    "track_genre",
    "artists",
    "duration_ms",
    "popularity",
    "engagement_score",
)


def played_catalogue_rows(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return each played track's catalogue rows, or one row of null attributes if unmatched.

    ``popularity`` is parsed as a number. ``play_count`` is the track's plays multiplied by its
    number of rows in the result.
    """
    attributes = tracks.withColumns(
        {
            "popularity": to_number(col("popularity")),
            "engagement_score": engagement_score(),
        }
    )
    play_count = col("count") * coalesce("listings", lit(1))
    return (
        plays.groupBy("track_id")
        .count()
        .join(listing_counts(tracks), "track_id", "left")
        .select("track_id", play_count.alias("play_count"))
        .join(attributes.select("track_id", *_TRACK_ATTRIBUTES), "track_id", "left")
    )


def enrich_plays(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Join plays to all their catalogue rows, adding hour, engagement score and track play count.

    The play count is pre-aggregated and joined in to avoid skew: a window partitioned by track
    would send every play of a popular track to one task.
    """
    listings = materialize(played_catalogue_rows(plays, tracks), "played-listings")
    skew_stats = KeySkewStats(
        listings.select("track_id", "play_count").distinct(), weight="play_count"
    )
    return lookup_join(plays, listings, "track_id", skew_of=skew_stats).select(
        "seq",
        "user_id",
        "track_id",
        "listen_time",
        hour("listen_time").alias("hour"),
        *_TRACK_ATTRIBUTES,
        "play_count",
    )
