"""Play-weighted distributions of catalogue attributes.

Track attributes are constant across a track's plays, so play counts per track are a lossless
pre-aggregation that is no larger than the catalogue. A sketch would require joining every play
to the catalogue first, which is more expensive and less accurate.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from playtally.catalogue.lookups import listing_counts
from playtally.operators.plays import plays_per_track, with_hour
from playtally.operators.quantiles import weighted_percentiles
from playtally.scratch import materialize

_DURATION_BUCKET_MS = (2048,)


def genre_duration_quantiles(
    plays: DataFrame,
    tracks: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute play-weighted duration percentiles per genre, which are robust to long mixes."""
    duration_counts = materialize(
        plays_per_track(plays)
        .join(listing_counts(tracks, "track_genre", "duration_ms"), "track_id")
        .groupBy("track_genre", "duration_ms")
        .agg(F.sum(col("plays") * col("listings")).alias("joined_rows")),
        "played-lengths",
    )
    return weighted_percentiles(
        duration_counts,
        "track_genre",
        "duration_ms",
        "joined_rows",
        percentiles,
        _DURATION_BUCKET_MS,
    )


def hourly_heavy_artists(
    plays: DataFrame, tracks: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return artist credits with at least ``min_share`` of the joined rows in an hour of day."""
    artist_counts = (
        plays_per_track(with_hour(plays), "hour")
        .join(listing_counts(tracks, "artists"), "track_id")
        .groupBy("hour", "artists")
        .agg(F.sum(col("plays") * col("listings")).alias("joined_rows"))
    )
    hourly_totals = artist_counts.groupBy("hour").agg(
        F.sum("joined_rows").alias("hour_rows")
    )
    # Safe to broadcast: ``hourly_totals`` has at most 24 rows.
    return (
        artist_counts.join(broadcast(hourly_totals), "hour")
        .filter(col("joined_rows") >= col("hour_rows") * Decimal(str(min_share)))
        .select(
            "hour", "artists", "hour_rows", col("joined_rows").alias("estimated_rows")
        )
    )
