"""Track-to-track transitions and the rankings derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from playtally.functions.buckets import hash_bucket
from playtally.operators.graphs import stationary_distribution
from playtally.operators.ranking import top_k_per_group
from playtally.operators.sequences import consecutive_play_pairs
from playtally.operators.skew import KeySkewStats, repartition_by_row_count

_LISTENER_BUCKETS = 64


def track_transitions(
    plays: DataFrame,
    skew_stats: KeySkewStats | None = None,
    count_listeners: bool = True,
) -> DataFrame:
    """Count transitions and distinct listeners from each track to a different next track.

    Listeners are counted per hash bucket first, so a pair of popular tracks does not skew one task.
    If ``count_listeners`` is False, that shuffle and the ``listeners`` column are omitted.
    """
    skew_stats = skew_stats or KeySkewStats(plays)
    pair_keys = ("track_id", "next_track_id")
    transitions = consecutive_play_pairs(plays, sizes=skew_stats).filter(
        "track_id != next_track_id"
    )
    if not count_listeners:
        return transitions.groupBy(*pair_keys).agg(count("*").alias("transitions"))
    return (
        transitions.withColumn("bucket", hash_bucket("user_id", _LISTENER_BUCKETS))
        .transform(repartition_by_row_count, skew_stats.rows(), *pair_keys, "bucket")
        .groupBy(*pair_keys, "bucket")
        .agg(
            count_distinct("user_id").alias("listeners"),
            count("*").alias("transitions"),
        )
        .transform(repartition_by_row_count, skew_stats.rows(), *pair_keys)
        .groupBy(*pair_keys)
        .agg(*(F.sum(name).alias(name) for name in ("listeners", "transitions")))
    )


def next_track_suggestions(plays: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` next tracks for each track, ranked by distinct listeners."""
    ranked = top_k_per_group(
        track_transitions(plays),
        by=["track_id"],
        order=[desc("listeners"), desc("transitions"), "next_track_id"],
        k=k,
        rank="next_rank",
    )
    return ranked.select(
        "track_id", "next_rank", "next_track_id", "listeners", "transitions"
    )


def track_flow_rank(
    plays: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each played track's PageRank on the transition graph, excluding self-loops."""
    edges = track_transitions(plays, count_listeners=False).selectExpr(
        "track_id AS source", "next_track_id AS target", "transitions AS weight"
    )
    nodes = plays.select(col("track_id").alias("node"))
    ranks = stationary_distribution(nodes, edges, damping, tolerance)
    return ranks.withColumnsRenamed({"node": "track_id", "probability": "flow_rank"})
