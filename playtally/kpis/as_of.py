"""Point-in-time genre KPIs, using the catalogue snapshot in effect at each play."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from playtally.catalogue.extracts import SnapshotCalendar
from playtally.functions.wallclock import calendar_date
from playtally.kpis.genre import aggregate_track_genres
from playtally.operators.cleaning import drop_incomplete
from playtally.operators.joins import lookup_join


def genre_kpis_as_of_play(plays: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute genre KPIs, joining each play to the latest catalogue snapshot on or before its date.

    Every snapshot is a full copy, so the applicable one depends only on the play's date. Resolving
    it first turns the as-of join into an equi-join on snapshot date and track. Plays whose track
    is missing from that snapshot are excluded.
    """
    snapshot_date = SnapshotCalendar.of(snapshots).in_force_on(col("listen_date"))
    dated_plays = plays.withColumn("listen_date", calendar_date("listen_time")).select(
        "seq", "user_id", "track_id", snapshot_date.alias("snapshot_date")
    )
    listings = aggregate_track_genres(drop_incomplete(snapshots), by=["snapshot_date"])
    return (
        lookup_join(dated_plays, listings, ["snapshot_date", "track_id"])
        .groupBy("track_genre")
        .agg(
            F.sum("listings").alias("joined_rows"),
            count_distinct("user_id").alias("unique_listeners"),
            (F.sum("duration") / F.sum("listings")).alias("avg_track_duration"),
            F.sum("score").alias("popularity_index"),
        )
    )
