"""Iterative graph operators. Each pass is checkpointed to shared storage before the next runs."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    signum,
    when,
    xxhash64,
)

from playtally.operators.joins import lookup_join
from playtally.operators.skew import partitions_for_rows
from playtally.operators.stacking import union_by_name
from playtally.scratch import materialize, temporary_dir
from playtally.sinks.files import write_parquet

_STEPS_PER_PASS = 6
_EDGES_PER_SALT = 100_000
_MIN_NODES_PER_TASK = 5_000


def _alternating_checkpoint_paths(spark: SparkSession, label: str) -> Iterator[str]:
    """Alternate between two paths so that only the latest two checkpoints are kept."""
    checkpoint_dir = temporary_dir(spark, label)
    return itertools.cycle([f"{checkpoint_dir}/even", f"{checkpoint_dir}/odd"])


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``node_pairs`` is a two-column edge list. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The steps never increase
    the edge count, and collapse a path of any length in a logarithmic number of passes.
    """
    checkpoint_paths = _alternating_checkpoint_paths(
        node_pairs.sparkSession, "components"
    )
    endpoint_cols = node_pairs.columns
    edges = node_pairs.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = write_parquet(
        edges.filter("node != root").distinct(), next(checkpoint_paths)
    )
    while not _is_forest_of_stars(edges):
        edges = write_parquet(_large_star(edges), next(checkpoint_paths))
        edges = write_parquet(_small_star(edges), next(checkpoint_paths))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = lookup_join(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all of its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    member = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, min_neighbours, "node")
    return joined.select(member.alias("node"), col("lowest").alias("root")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").isEmpty()


def stationary_distribution(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Run weighted PageRank and return each ``node`` with its ``out_weight`` and ``probability``.

    ``nodes`` contains each ``node`` at least once, and ``edges`` has ``source``, ``target`` and a
    positive ``weight``. The random walk follows an edge with probability ``damping``; otherwise,
    and always at a dangling node, it teleports to a random node. Every probability is within the
    relative ``tolerance`` of its true value.

    The true values y are proportional to the solution of y = 1 + damping * P^T y. If a step
    x -> teleport + damping * P^T x changes each node by an amount between low and high, then x lies
    between (teleport - high) * y and (teleport - low) * y at every node. The convergence check
    uses this bound.
    """
    indexed_nodes, transitions = _prepare_walk(nodes, edges)
    num_nodes = indexed_nodes.count()
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        partitions_for_rows(num_nodes),
        min(parallelism, 1 + num_nodes // _MIN_NODES_PER_TASK),
    )
    transitions = transitions.repartition(num_partitions, "id", "salt").persist()
    try:
        # Populate the cache so that the planner knows its partitioning and shuffles only the ranks.
        transitions.count()
        return _iterate_until_converged(indexed_nodes, transitions, damping, tolerance)
    finally:
        transitions.unpersist()


def _iterate_until_converged(
    indexed_nodes: DataFrame, transitions: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    ranks = indexed_nodes.select("id", "salts", lit(1.0).alias("rank"))
    checkpoint_paths = _alternating_checkpoint_paths(
        indexed_nodes.sparkSession, "ranks"
    )
    teleport = 1 - damping
    delta = col("rank") - col("previous")
    for _ in range(_max_passes(damping, tolerance)):
        for _ in range(_STEPS_PER_PASS):
            ranks = _pagerank_step(ranks, transitions, teleport, damping)
        ranks = write_parquet(ranks, next(checkpoint_paths))
        stats = ranks.agg(
            count("*").alias("nodes"),
            F.sum("rank").alias("total"),
            F.sum(col("rank") * signum("out_weight")).alias("walking"),
            F.min(delta).alias("low"),
            F.max(delta).alias("high"),
        ).first()
        if not stats.nodes or stats.high - stats.low <= tolerance * (
            teleport - stats.high
        ):
            probabilities = ranks.select(
                "id", (col("rank") / (stats.total or 1.0)).alias("probability")
            )
            return indexed_nodes.join(probabilities, "id").select(
                "node", "out_weight", "probability"
            )
        teleport = (stats.total - damping * stats.walking) / stats.nodes
    raise ArithmeticError(f"the walk did not settle to within {tolerance}")


def _max_passes(damping: float, tolerance: float) -> int:
    """Return the number of passes needed to reduce the error below double precision."""
    return math.ceil(math.log(tolerance * 1e-16, damping) / _STEPS_PER_PASS)


def _prepare_walk(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with a compact ``id`` and the edges with their transition probabilities.

    The edges of a high-degree node are split across several ``salts``. Each node also gets a
    zero-weight self-loop that holds its attributes, so a step needs one join and one aggregation.
    """
    edges = materialize(edges, "edges")
    indexed_nodes = materialize(
        edges.select(col("source").alias("node"), "weight")
        .unionByName(nodes.select("node", lit(0).alias("weight")))
        .groupBy("node")
        .agg(
            F.sum("weight").alias("out_weight"),
            (1 + floor(count_if(col("weight") > 0) / _EDGES_PER_SALT)).alias("salts"),
        )
        .withColumn("id", monotonically_increasing_id()),
        "nodes",
    )
    sources = indexed_nodes.withColumnRenamed("node", "source")
    targets = indexed_nodes.selectExpr("node AS target", "id AS target_id")
    edge_transitions = (
        lookup_join(edges, sources, "source")
        .transform(lookup_join, targets, "target", skew_of=edges)
        .select(
            "id",
            pmod(xxhash64("target_id"), "salts").alias("salt"),
            "target_id",
            (col("weight") / col("out_weight")).alias("share"),
        )
    )
    self_loops = indexed_nodes.selectExpr(
        "id", "0 AS salt", "id AS target_id", "0D AS share", "out_weight", "salts"
    )
    return indexed_nodes, materialize(
        union_by_name([edge_transitions, self_loops]), "moves"
    )


def _pagerank_step(
    ranks: DataFrame, transitions: DataFrame, teleport: float, damping: float
) -> DataFrame:
    """Run one PageRank step and return the updated ranks alongside the ``previous`` ones.

    Ranks are never broadcast, as that would collect them on the driver at every step. With a
    shuffle hash join, each task holds only the ranks of its own source nodes.
    """
    salted_ranks = ranks.selectExpr(
        "id", "explode(sequence(0, salts - 1)) AS salt", "rank"
    )
    contributions = transitions.join(salted_ranks.hint("shuffle_hash"), ["id", "salt"])
    return contributions.groupBy(col("target_id").alias("id")).agg(
        F.max("out_weight").alias("out_weight"),
        F.max("salts").alias("salts"),
        max_by("rank", "salts").alias("previous"),
        (teleport + damping * F.sum(col("rank") * col("share"))).alias("rank"),
    )
