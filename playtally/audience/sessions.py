"""Sessionize each listener's plays, splitting on inactivity gaps of more than 30 minutes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from playtally.audience.taste import summarize_with_genres
from playtally.catalogue.lookups import track_genre_lists
from playtally.operators.joins import lookup_join
from playtally.operators.sequences import SESSION_GAP
from playtally.operators.skew import KeySkewStats, transform_with_skew_handling
from playtally.operators.spans import (
    as_spans,
    number_sessions,
    slot_spans,
    with_session_slot,
)
from playtally.schemas import PLAY_KEY
from playtally.scratch import materialize


def listening_sessions(
    plays: DataFrame, tracks: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each session's number, first and last play, play count, distinct tracks and top genre.

    Genres are joined first so that all later steps can reuse a single shuffle by listener.

    Hot users are sessionized on one row per time slot, and the session numbers are then joined
    back to their plays by slot. No step has to buffer a whole session, which for a continuously
    active shared account would be its entire history.
    """
    skew_stats = KeySkewStats(plays, expected=["user_id", "track_id"])
    genres = track_genre_lists(tracks)
    enriched = lookup_join(
        plays.select(*PLAY_KEY, "seq"),
        genres,
        "track_id",
        "left",
        skew_stats,
        skew_stats.rows(),
    )

    def summarize(sessionized: DataFrame) -> DataFrame:
        return summarize_with_genres(sessionized, ["user_id", "session_number"])

    def sessionize(df: DataFrame) -> DataFrame:
        return summarize(number_sessions(as_spans(df), max_gap))

    def sessionize_hot(df: DataFrame) -> DataFrame:
        df = materialize(df, "busy-accounts")
        sessionized = number_sessions(slot_spans(df, max_gap), max_gap)
        slots = materialize(sessionized.drop("first_play", "last_play"), "sessions")
        spans = as_spans(with_session_slot(df, max_gap))
        slot_skew_stats = KeySkewStats(slots, weight="plays")
        return summarize(
            lookup_join(
                spans, slots.drop("plays"), ["user_id", "slot"], skew_of=slot_skew_stats
            )
        )

    return transform_with_skew_handling(
        enriched, "user_id", sessionize, sessionize_hot, skew_stats
    )
