"""Mix sources to target weights using pivotal sampling (dependent rounding).

At a sampling rate of 1.4, each document gets one copy and a 40% probability of another. Fractional
copies are rounded in pairs: words are randomly reallocated from one to the other until one of them
is a whole copy or zero. This preserves their sum and each one's expected value. The residual is
carried into the next pair, first within a leaf of the source's reduction tree and then across
leaves, until only one remains. See Deville and Tillé, "Unequal Probability Sampling Without
Replacement Through a Splitting Method" (1998).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from playtally.functions.names import quoted_col
from playtally.llm.expressions import document_key, pack_rows, unpack_rows, split_words
from playtally.operators.joins import lookup_join
from playtally.operators.stacking import union_by_name
from playtally.scratch import materialize

_ROW_NUMBER_BITS = 33


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin.

    Sources are ordered by code point, with null last.
    """
    sorted_sources = materialize(
        docs.select(quoted_col(source_col).alias("source"))
        .distinct()
        .orderBy(asc_nulls_last("source"))
        .select(
            "source",
            spark_partition_id().alias("part"),
            (monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)).alias("place"),
        ),
        "sources",
    )
    # This unpartitioned window only sees one row per shuffle partition.
    preceding_rows = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets = (
        sorted_sources.groupBy("part")
        .count()
        .select("part", preceding_rows.alias("before"))
    )
    cycle_index = ((col("before") + col("place")) % len(cycle)).cast("int")
    weight = lit([float(value) for value in cycle])[cycle_index]
    return sorted_sources.join(broadcast(offsets), "part").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` to include in the mix.

    The mix has ``budget`` times the corpus word count, allocated by the ``weight`` of each
    ``source`` in ``weights``. Each target is capped at ``max_copies`` times its source's word
    count, and the excess is redistributed to the other sources by weight. Each source ends within
    half a document of its target. The result depends on the rows and ``seed``, not on partitioning.

    Returns the id, ``size`` in words, ``source_size``, ``target``, the words ``taken``, ``copies``,
    ``source``, and the join ``key`` used by :func:`apply_mix`. Other columns are ignored.

    Null is treated as a regular source, and a source without a weight is not sampled. A null or
    empty text has size 0 and no copies; long texts are never truncated. Rows with the same id
    (including null), source and text count as one document of their combined size, and get the same
    number of copies. Empty input gives empty output.
    """
    doc_sizes = materialize(
        docs.select(
            _key(id_col, text_col, source_col).alias("key"),
            size(split_words(quoted_col(text_col))).cast("long").alias("size"),
        ),
        "sizes",
    ).withColumn("group", struct("key.source"))
    source_targets, max_source_rows = _compute_source_targets(
        doc_sizes, weights, budget, max_copies
    )
    rate = least(try_divide("target", "source_size"), lit(float(max_copies)))
    doc_rates = lookup_join(doc_sizes, source_targets, "group").withColumn(
        "rate", when(col("size") > 0, rate).otherwise(0.0)
    )

    leaf_id = pmod(xxhash64(lit(seed), "key"), ceil(col("rows") / fan_in))
    fractional_copies = (
        doc_rates.filter(col("rate") % 1 > 0)
        .groupBy("key", "rate", leaf_id.alias("node"))
        .agg(F.sum("size").cast("double").alias("words"))
        .select(
            "node",
            _fractional_copy(col("key"), col("words"), col("rate") % 1 * col("words")),
        )
    )
    sampled_keys = _hierarchical_pivotal_sample(
        fractional_copies, math.ceil(max_source_rows / fan_in), fan_in, seed
    )
    copies = floor("rate") + coalesce("extra", lit(0))
    return doc_rates.join(
        sampled_keys.withColumn("extra", lit(1)), "key", "left"
    ).select(
        col("key.id").alias(id_col),
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        "key.source",
        "key",
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, per the ``plan`` from :func:`plan_mix`."""
    copy_counts = (
        plan.filter("copies > 0").groupBy("key").agg(F.max("copies").alias("copies"))
    )
    joined = pack_rows(docs, key=_key(id_col, text_col, source_col)).join(
        copy_counts, "key"
    )
    return unpack_rows(joined.select("row", explode(sequence(lit(1), "copies"))), {})


def _key(id_col: str, text_col: str, source_col: str) -> Column:
    return document_key(id_col, text_col).withField("source", quoted_col(source_col))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> tuple[DataFrame, int]:
    """Return each source's ``rows``, ``source_size`` and ``target``, and the largest row count."""
    source_weights = weights.groupBy(struct("source").alias("group")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        doc_sizes.groupBy("group")
        .agg(count("*").alias("rows"), F.sum("size").alias("source_size"))
        .join(source_weights, "group", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0))),
        "targets",
    )
    word_cap = max_copies * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > word_cap
        remaining_words, uncapped_weight, max_source_rows = sources.agg(
            budget * F.sum("source_size")
            - F.sum(when(is_capped, word_cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            F.max("rows"),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            target = least(col("weight") * words_per_weight, word_cap.cast("double"))
            return sources.withColumn("target", target), max_source_rows or 0
        words_per_weight = remaining_words / uncapped_weight


def _fractional_copy(
    key: Column, word_count: Column, allocated_words: Column
) -> Column:
    """Build the struct for an extra copy that has ``allocated_words`` of its ``word_count``."""
    return struct(
        key.alias("key"), word_count.alias("words"), allocated_words.alias("held")
    ).alias("claim")


def _hierarchical_pivotal_sample(
    fractional_copies: DataFrame, n_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the ``key`` of each fractional copy that is rounded up to a whole copy.

    Each node of the reduction tree processes about ``fan_in`` fractional copies.
    """
    if fan_in < 2:
        raise ValueError("a node of the tree must take at least two claims")
    sampled_by_level = []
    n_nodes = n_leaves
    while True:
        copies_by_node = fractional_copies.groupBy("claim.key.source", "node").agg(
            sort_array(collect_list("claim")).alias("claims")
        )
        outcome = _pivotal_sample(col("claims"), lit(f"{seed}/{len(sampled_by_level)}"))
        level_results = materialize(
            copies_by_node.select("node", outcome.alias("outcome")), "duels"
        )
        sampled_by_level.append(
            level_results.select(explode("outcome.raised").alias("key"))
        )
        parent_id = floor(col("node") / fan_in)
        fractional_copies = level_results.select(
            parent_id.alias("node"), "outcome.claim"
        )
        if n_nodes <= 1:
            sampled_residuals = fractional_copies.filter(
                "2 * claim.held >= claim.words"
            ).select("claim.key")
            return union_by_name([*sampled_by_level, sampled_residuals])
        n_nodes = math.ceil(n_nodes / fan_in)


def _pivotal_sample(fractional_copies: Column, seed: Column) -> Column:
    """Reduce a node's fractional copies to a residual (``claim``) and sampled keys (``raised``)."""

    def round_pair(acc: Column, candidate: Column) -> Column:
        residual = acc.claim
        total_allocated = residual.held + candidate.held

        def reallocate(recipient: Column, donor: Column) -> Column:
            recipient_rounded_up = struct(
                _fractional_copy(
                    donor.key, donor.words, total_allocated - recipient.words
                ),
                array_append(acc.raised, recipient.key).alias("raised"),
            )
            donor_rounded_down = struct(
                _fractional_copy(recipient.key, recipient.words, total_allocated),
                acc.raised.alias("raised"),
            )
            return when(
                total_allocated >= recipient.words, recipient_rounded_up
            ).otherwise(donor_rounded_down)

        gain = least(residual.words, total_allocated) - residual.held
        loss = least(candidate.words, total_allocated) - candidate.held
        uniform_draw = shiftrightunsigned(xxhash64(seed, candidate.key), 11) / float(
            1 << 53
        )
        residual_is_recipient = uniform_draw * (gain + loss) < loss
        return when(residual_is_recipient, reallocate(residual, candidate)).otherwise(
            reallocate(candidate, residual)
        )

    initial = struct(
        fractional_copies[0].alias("claim"),
        F.slice(fractional_copies["key"], 1, 0).alias("raised"),
    )
    return aggregate(
        F.slice(fractional_copies, 2, size(fractional_copies)), initial, round_pair
    )
