"""Predict track genres so that untagged tracks can be included in the genre KPIs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from playtally.catalogue.lookups import track_artists
from playtally.functions.aggregates import arg_max
from playtally.functions.buckets import hash_bucket
from playtally.operators.joins import lookup_join
from playtally.operators.ranking import with_global_row_number
from playtally.operators.skew import KeySkewStats, transform_with_skew_handling
from playtally.scratch import materialize

# Scale votes to integers so that totals do not depend on summation order.
_VOTE_SCALE = 1_000_000

# Additive smoothing: added to the voter count when averaging a track's votes.
_ARTIST_SMOOTHING = 0
_LISTENER_SMOOTHING = 3

# Aggregating the votes of one track-voter link uses about as much memory as this many narrow rows.
_ROWS_PER_VOTER_LINK = 3


def predict_missing_genres(tracks: DataFrame, plays: DataFrame) -> DataFrame:
    """Predict a genre for each track in the raw catalogue and flag whether it is correct.

    A track's artists and listeners vote for the genres of their other tracks. The catalogue is
    split into two folds, and a track without votes gets the most common genre of the other fold.
    A track's own labels are never used, so ``correct`` measures accuracy on labelled tracks
    without label leakage.
    """
    tracks = tracks.filter(col("track_id").isNotNull())
    # Encode genres as integers in name order, so that ties break the same way as by name.
    genre_index = (
        tracks.filter(col("track_genre") != "").select("track_genre").distinct()
    )
    genre_index = with_global_row_number(genre_index, ["track_genre"], "genre")
    genre_index = materialize(
        genre_index.withColumn("genre", col("genre").cast("int")), "genres"
    )
    labelled = materialize(
        lookup_join(
            tracks.select("track_id", "track_genre"), genre_index, "track_genre", "left"
        )
        .groupBy("track_id")
        .agg(collect_set("genre").alias("labels")),
        "labels",
    )
    artist_links = materialize(
        track_artists(tracks).toDF("track_id", "voter"), "credited"
    )
    listener_links = materialize(
        plays.selectExpr("track_id", "user_id AS voter").distinct(), "heard"
    )
    artist_skew, listener_skew = (
        KeySkewStats(links, expected=links.columns)
        for links in (artist_links, listener_links)
    )
    artist_ballots = _voter_genre_counts(
        artist_links, labelled, artist_skew
    ).withColumn("is_artist", lit(True))
    listener_ballots = _voter_genre_counts(
        listener_links, labelled, listener_skew
    ).withColumn("is_artist", lit(False))
    predict = partial(_predict_by_vote, labelled=labelled)
    ballots = artist_ballots.unionByName(listener_ballots)
    effective_rows = _ROWS_PER_VOTER_LINK * (artist_skew.rows() + listener_skew.rows())
    vote_predictions = transform_with_skew_handling(
        ballots, "track_id", predict, predict, listener_skew, effective_rows
    )

    genre = coalesce("elected", _out_of_fold_majority_genre(labelled))
    predictions = labelled.join(vote_predictions, "track_id", "left").withColumn(
        "genre", genre
    )
    return lookup_join(
        materialize(predictions, "predicted"), genre_index, "genre", "left"
    ).select(
        "track_id",
        size("labels").alias("n_labels"),
        col("track_genre").alias("predicted_genre"),
        when(size("labels") > 0, array_contains("labels", col("genre"))).alias(
            "correct"
        ),
    )


def _voter_genre_counts(
    links: DataFrame, labelled: DataFrame, skew_stats: KeySkewStats
) -> DataFrame:
    """Return the voter's ``genres`` and their ``counts`` for each distinct track-voter link.

    Counts are aggregated once per voter, which avoids a track-to-track self-join. Every track also
    gets a null sentinel genre, which sorts first. Its count gives the number of tracks per voter
    here, and the number of voters per track downstream, without another pass over the links.
    """
    join_links = partial(lookup_join, links, skew_of=skew_stats, rows=skew_stats.rows())
    genres = array_append(coalesce("labels", array()), lit(None))
    genre_count = struct("genre", col("count").cast("int").alias("count"))
    counts_per_voter = (
        join_links(labelled, "track_id", "left")
        .select("voter", explode(genres).alias("genre"))
        .groupBy("voter", "genre")
        .count()
        .groupBy("voter")
        .agg(sort_array(collect_list(genre_count)).alias("ballot"))
        .selectExpr("voter", "ballot.genre AS genres", "ballot.count AS counts")
    )
    return join_links(materialize(counts_per_voter, "ballots"), "voter").drop("voter")


def _predict_by_vote(ballots: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict each track's genre (``elected``) from its mean artist and mean listener votes.

    A vote is the squared share of the genre among the voter's tracks, so a single-genre voter
    outweighs many voters with broad tastes. ``if_label`` is the leave-one-out vote, used when the
    track itself has that label; ``if_not`` is used otherwise.
    """

    def sum_votes(tracks_in_genre: Column) -> Column:
        return F.sum(ceil((tracks_in_genre / col("counts")[0]) ** 2 * _VOTE_SCALE))

    genre_count = col("counts")[col("place")]
    num_voters = F.max("voters").over(Window.partitionBy("track_id", "is_artist"))
    smoothing = when(col("is_artist"), _ARTIST_SMOOTHING).otherwise(_LISTENER_SMOOTHING)
    is_own_label = array_contains("labels", col("genre"))
    vote_total = when(is_own_label, col("if_label")).otherwise(col("if_not"))
    return (
        ballots.select("*", posexplode("genres").alias("place", "genre"))
        .groupBy("track_id", "is_artist", "genre")
        .agg(
            count("*").alias("voters"),
            sum_votes(genre_count - 1).alias("if_label"),
            sum_votes(genre_count).alias("if_not"),
        )
        .withColumn("voters", num_voters + smoothing)
        .filter(col("genre").isNotNull())
        .join(labelled, "track_id")
        .groupBy("track_id", "genre")
        .agg(F.sum(vote_total / col("voters")).alias("support"))
        .filter("support > 0")
        .groupBy("track_id")
        .agg(arg_max("genre", "support").alias("elected"))
    )


def _out_of_fold_majority_genre(labelled: DataFrame) -> Column:
    fold = hash_bucket("track_id", 2)
    top_genre_by_fold = dict(
        labelled.select(fold.alias("half"), explode("labels").alias("genre"))
        .groupBy("half", "genre")
        .count()
        .groupBy("half")
        .agg(arg_max("genre", "count"))
        .collect()
    )
    return when(fold == 0, top_genre_by_fold.get(1)).otherwise(top_genre_by_fold.get(0))
