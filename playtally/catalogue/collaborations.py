"""Artist collaboration graph built from shared track credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    lit,
    sha2,
    size,
    sort_array,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.functions.tracks import split_artist_credits
from playtally.operators.graphs import connected_components
from playtally.operators.joins import lookup_join
from playtally.scratch import materialize


def artist_collaboration_groups(
    tracks: DataFrame, large_lineup_threshold: int = 32
) -> DataFrame:
    """Assign each artist to a connected component of the shared-credit graph.

    ``group_id`` is the smallest name in the component, and ``collaborators`` counts the artists
    who share a credit with this one. A credit with k names adds k edges to its first artist,
    rather than one edge per pair.
    """
    members = materialize(_lineup_members(tracks), "lineups")
    components = connected_components(members.select("artist", "first_name"))
    artists = materialize(
        _count_collaborators(members, large_lineup_threshold)
        .join(components.withColumnRenamed("node", "artist"), "artist", "left")
        .select(
            "artist", coalesce("root", "artist").alias("group_id"), "collaborators"
        ),
        "artists",
    )
    group_sizes = artists.groupBy("group_id").agg(count("*").alias("group_size"))
    with_group_size = lookup_join(artists, group_sizes, "group_id")
    return with_group_size.select("artist", "group_id", "group_size", "collaborators")


def _lineup_members(tracks: DataFrame) -> DataFrame:
    """Return one row per artist in each ``lineup`` (a distinct set of credited names)."""
    names = col("names")
    return (
        tracks.select(sort_array(split_artist_credits()).alias("names"))
        .distinct()
        .select(
            unhex(sha2(array_join(names, ";"), 256)).alias("lineup"),
            size(names).alias("lineup_size"),
            get(names, 0).alias("first_name"),
            names,
        )
        .withColumn("artist", explode(names))
        .drop("names")
    )


def _count_collaborators(members: DataFrame, large_lineup_threshold: int) -> DataFrame:
    """Count the other distinct artists in the union of each artist's lineups.

    Artists in the same set of large lineups share a fingerprint (the ``troupe`` column), and the
    union of those lineups is counted once per fingerprint. Individual artists are self-joined only
    within small lineups, which yields fewer than ``large_lineup_threshold`` rows per credited name.
    Large lineups such as choirs therefore cost one row per member rather than one per pair.
    """
    is_large = col("lineup_size") >= large_lineup_threshold
    fingerprint = (
        bit_xor(when(is_large, xxhash64("lineup", lit(seed)))) for seed in range(2)
    )
    artists = materialize(
        members.groupBy("artist").agg(concat_ws(" ", *fingerprint).alias("troupe")),
        "troupes",
    )
    memberships = materialize(
        lookup_join(members.drop("first_name"), artists, "artist"), "seats"
    )

    blocks = memberships.filter(is_large).groupBy("lineup", "troupe").count()
    other_blocks = blocks.withColumnRenamed("troupe", "other_troupe")
    block_pairs = materialize(
        lookup_join(blocks.drop("count"), other_blocks, "lineup")
        .drop("lineup")
        .distinct(),
        "meetings",
    )
    large_counts = block_pairs.groupBy("troupe").agg(F.sum("count").alias("in_large"))

    small_lineups = memberships.filter(~is_large).select("lineup", "artist", "troupe")
    pairs = small_lineups.join(
        small_lineups.toDF("lineup", "partner", "other_troupe"), "lineup"
    )
    small_counts = (
        lookup_join(
            pairs, block_pairs.drop("count"), ["troupe", "other_troupe"], "left_anti"
        )
        .groupBy("artist")
        .agg(count_distinct("partner").alias("in_small"))
    )
    collaborator_count = zeroifnull("in_large") + zeroifnull("in_small") - 1
    counts = lookup_join(artists, large_counts, "troupe", "left").join(
        small_counts, "artist", "left"
    )
    return counts.select("artist", collaborator_count.alias("collaborators"))
