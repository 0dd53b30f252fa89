"""Recommend tracks that a listener has not played yet.

The model is a one-step random walk: pick one of the listener's tracks in proportion to its play
count, then either follow a transition that other listeners made from it or jump to a track from the
audience ranking. A track's score is the total weight of reaching it. All transitions contribute.
Frequent ones (``is_lead``) are followed directly from their source track. Rare ones are too noisy
individually, so they are pooled: their weight goes to the ranking, where each boosts its target.

Every unplayed track has a score, but only a few candidates need scoring. A track with no frequent
transition from the listener's history is scored by the ranking alone, so it can reach their top k
only if it is among the first k unplayed tracks in the ranking. This gives the exact top k without
a cross join of listeners and tracks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.flows.transitions import track_transitions
from playtally.models.holdout import days_before, last_listen_date
from playtally.operators.joins import lookup_join
from playtally.operators.plays import plays_per_track
from playtally.operators.ranking import with_global_row_number, top_k_per_group
from playtally.operators.skew import (
    KeySkewStats,
    shuffle_partitions,
    repartition_by_row_count,
    with_salt_count,
)
from playtally.operators.stacking import union_by_name
from playtally.scratch import materialize

# A frequent transition needs this many listeners and this share of its track's outgoing total.
_MIN_LISTENERS = 2
_MIN_SHARE = 0.02

# Pseudo-count added to share denominators, so that scores rely on audience size if data is sparse.
_SMOOTHING = 5

# Fraction of the weight left after frequent transitions that goes to the audience ranking.
_AUDIENCE_WEIGHT = 0.5

# Scale transition scores and shares to integers so that summation order cannot affect ties.
_SCORE_SCALE = 10**15
_SHARE_SCALE = 10**7

_RANKING_PAGE_SIZE = 10_000


def track_recommendations(
    plays: DataFrame, tracks: DataFrame, k: int = 10, holdout_days: int = 7
) -> DataFrame:
    """Recommend tracks with the last ``holdout_days`` held out; ``hit`` marks those played then."""
    catalogue_ids = materialize(tracks.select("track_id").distinct(), "catalogued")
    skew_stats = KeySkewStats(plays, expected=["track_id"])
    matched_plays = lookup_join(
        plays.drop("delivered_at"),
        catalogue_ids,
        "track_id",
        "left_semi",
        skew_stats,
        skew_stats.rows(),
    )
    matched_plays = materialize(matched_plays, "listed-plays")
    is_held_out = days_before(last_listen_date(matched_plays)) < holdout_days
    holdout_plays = matched_plays.filter(is_held_out).select(
        "user_id", "track_id", lit(True).alias("hit")
    )
    return (
        recommend(matched_plays.filter(~is_held_out), k)
        .join(holdout_plays.distinct(), ["user_id", "track_id"], "left")
        .select(
            "user_id",
            "rec_rank",
            "track_id",
            "score",
            col("hit").isNotNull().alias("hit"),
        )
    )


def recommend(plays: DataFrame, k: int = 10) -> DataFrame:
    """Return each listener's top ``k`` tracks among those played only by other listeners."""
    history = materialize(plays_per_track(plays, "user_id"), "heard")
    history_skew = KeySkewStats(history, expected=["user_id", "track_id"])
    transitions = materialize(
        _track_transitions(plays, KeySkewStats(history, weight="plays")), "moves"
    )
    ranking = materialize(
        _rank_by_audience(history, transitions.filter("NOT is_lead")), "audience-chart"
    )
    target_shares = ranking.select(
        col("track_id").alias("next_track_id"), "audience_share"
    )
    frequent_transitions = transitions.filter("is_lead").select(
        "track_id", "next_track_id", "share"
    )
    frequent_transitions = materialize(
        lookup_join(frequent_transitions, target_shares, "next_track_id"), "leads"
    )
    frequent_totals = frequent_transitions.groupBy("track_id").agg(
        F.sum(floor(col("share") * _SHARE_SCALE)).alias("led"),
        count("*").alias("leads"),
    )
    join_kwargs = {"skew_of": history_skew, "rows": history_skew.rows()}
    smoothed_plays = F.sum("plays") + _SMOOTHING
    residual_weight = (
        1 - zeroifnull(F.sum(col("plays") * col("led"))) / _SHARE_SCALE / smoothed_plays
    )
    listener_stats = materialize(
        lookup_join(history, frequent_totals, "track_id", "left", **join_kwargs)
        .groupBy("user_id")
        .agg(
            smoothed_plays.alias("all_plays"),
            count("*").alias("tracks"),
            (zeroifnull(F.sum("leads")) + 2 * count("*") + k).alias("candidates"),
            (_AUDIENCE_WEIGHT * residual_weight).alias("chart_weight"),
        ),
        "listeners",
    )
    transition_score = col("plays") / col("all_plays") * col("share")
    transition_candidates = (
        lookup_join(
            history,
            listener_stats.drop("tracks", "candidates"),
            "user_id",
            **join_kwargs,
        )
        .transform(lookup_join, frequent_transitions, "track_id", **join_kwargs)
        .select(
            "user_id",
            col("next_track_id").alias("track_id"),
            floor(transition_score * _SCORE_SCALE).alias("pull"),
            "chart_weight",
            "audience_share",
        )
    )
    already_played = history.select("user_id", "track_id", lit(True).alias("is_heard"))
    total_transition_score = coalesce(F.sum("pull") / _SCORE_SCALE, lit(0.0))
    score = total_transition_score + F.max(col("chart_weight") * col("audience_share"))
    # Partition by listener so each task emits only its top candidates; salt hot keys across tasks.
    candidate_skew = KeySkewStats(listener_stats, weight="candidates")
    scored = (
        union_by_name(
            [
                transition_candidates,
                _popular_candidates(listener_stats, ranking, k),
                already_played,
            ]
        )
        .transform(with_salt_count, ["user_id"], candidate_skew.hot(["user_id"]))
        .withColumn("piece", pmod(xxhash64("track_id"), "_pieces"))
        .transform(repartition_by_row_count, candidate_skew.rows(), "user_id", "piece")
        .groupBy("user_id", "piece", "track_id")
        .agg(when(count("is_heard") == 0, score).alias("score"))
        .filter(col("score").isNotNull())
        .drop("piece")
    )
    return top_k_per_group(
        scored, ["user_id"], [desc("score"), "track_id"], k, "rec_rank"
    )


def _rank_by_audience(history: DataFrame, rare_transitions: DataFrame) -> DataFrame:
    """Rank tracks (``position``) by their ``audience_share`` of listeners and rare transitions."""
    listener_counts = history.select("track_id", lit(1).alias("listeners")).unionByName(
        rare_transitions.select(col("next_track_id").alias("track_id"), "listeners")
    )
    total = listener_counts.agg(F.sum("listeners")).first()[0] or 1
    shares = listener_counts.groupBy("track_id").agg(
        (F.sum("listeners") / total).alias("audience_share")
    )
    return with_global_row_number(
        shares, [desc("audience_share"), "track_id"], "position"
    )


def _track_transitions(plays: DataFrame, skew_stats: KeySkewStats) -> DataFrame:
    """Return transitions with their smoothed outgoing ``share`` and ``is_lead`` (frequent) flag."""
    transitions = materialize(
        track_transitions(plays, skew_stats).drop("transitions"), "transitions"
    )
    totals = transitions.groupBy("track_id").agg(F.sum("listeners").alias("onward"))
    listeners = col("listeners")
    outgoing_total = col("onward")
    is_frequent = (listeners >= _MIN_LISTENERS) & (
        listeners >= _MIN_SHARE * outgoing_total
    )
    derived_cols = {
        "share": listeners / (outgoing_total + _SMOOTHING),
        "is_lead": is_frequent,
    }
    return lookup_join(transitions, totals, "track_id").withColumns(derived_cols)


def _popular_candidates(
    listener_stats: DataFrame, ranking: DataFrame, k: int
) -> DataFrame:
    """Return enough top-ranked tracks for each listener to include ``k`` unplayed ones.

    Positions are generated in pages, since a shared account may have played most of the catalogue.
    """
    max_position = col("tracks") + k
    start = col("start")
    page = sequence(start, least(start + _RANKING_PAGE_SIZE - 1, max_position))
    positions = (
        listener_stats.withColumn(
            "start", explode(sequence(lit(1), max_position, lit(_RANKING_PAGE_SIZE)))
        )
        .repartition(shuffle_partitions(ranking.sparkSession), "user_id", "start")
        .select("user_id", "chart_weight", explode(page).alias("position"))
    )
    return lookup_join(positions, ranking, "position").drop("position")
