"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

With all sets in a global order, rarest shingle first, two sets that need an overlap of o must share
at least m shingles outside their last o - m. Each document uses the m with the lowest estimated
cost: a larger m lengthens the prefix but leaves fewer candidates to verify. See Wang, Li and Feng,
"Can We Beat the Prefix Filtering?" (2012).

Pairs within a duplicate cluster are not enumerated. Each posting list is first matched only against
one pivot document per size band, which connects such a cluster in linear time. A second pass
compares only documents in different components. No candidate is dropped, so the components are
exact. Use :func:`jaccard_links` to verify and list the individual pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    ln,
    log,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from playtally.functions.names import quoted_col
from playtally.llm.expressions import (
    array_sum,
    document_key,
    let,
    pack_rows,
    unpack_rows,
)
from playtally.llm.shingles import shared_shingles
from playtally.operators.graphs import connected_components
from playtally.operators.joins import lookup_join
from playtally.scratch import materialize

_MATCH_CHOICES = (1, 2, 3, 5, 8)
_POSTINGS_PER_SALT = 256
_SIZE_BAND_RATIO = 1.1


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning the id, ``n_shingles`` and ``component_id`` of each row.

    Each document is represented by its set of ``width``-word shingles, with A-Z lowercased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``threshold``, and ``component_id`` is the smallest id in the connected component.
    Shingles are compared by 64-bit hashes.

    Null or blank text has an empty set and matches nothing. Long texts are not truncated. Rows
    with the same id are separate documents unless their texts are also equal. Rows with null ids
    are included, but ``component_id`` is null only if the component has no other id. Other columns
    are ignored, and empty input produces empty output.
    """
    return _compute_components(docs, threshold, width, id_col, text_col).select(
        col("key.id").alias(id_col),
        col("size").alias("n_shingles"),
        col("component.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to one row per component of :func:`jaccard_components`, preserving all columns.

    Keeps the row with the smallest id, breaking ties by smallest text hash and then row hash.
    Documents without words are kept, but those with the same id and text are deduplicated.
    """
    root_keys = (
        _compute_components(docs, threshold, width, id_col, text_col)
        .filter("key = component")
        .select("key")
    )
    dedup_window = Window.partitionBy("key").orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduplicated = (
        pack_rows(docs, key=document_key(id_col, text_col))
        .join(root_keys, "key", "left_semi")
        .withColumn("repeat", row_number().over(dedup_window))
        .filter("repeat = 1")
    )
    return unpack_rows(deduplicated, {})


def jaccard_links(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return every edge of the :func:`jaccard_components` similarity graph, as two DataFrames.

    The first maps the id of each row of ``docs`` to its ``set_key``, a struct holding the smallest
    ``id`` with the same shingle set. Documents with the same ``set_key`` are all linked, and a
    document without words has its own key. The second lists each linked pair of distinct sets once,
    with ``set_a`` < ``set_b``. Exact duplicates therefore produce no pairs, but n near duplicates
    produce up to n (n - 1) / 2.
    """
    sizes, sets, min_similarity = _prepare_shingle_sets(
        docs, threshold, width, id_col, text_col
    )
    # A shingle outside the bundles is unique to its document, so that set has no exact duplicate.
    fully_shared_sets = sets.filter(array_sum(col("bundles.weight")) == col("size"))
    set_hashes = fully_shared_sets.select("key", xxhash64("bundles").alias("content"))
    root_keys = set_hashes.groupBy("content").agg(F.min("key").alias("root"))
    identical_sets = lookup_join(set_hashes, root_keys, "content").select(
        col("key").alias("node"), "root"
    )
    roots = materialize(identical_sets, "equal-sets")

    postings = _build_inverted_index(
        _assign_components(sets, roots).filter("key = component")
    )
    ordered_pairs = _generate_candidates(postings, postings).filter(
        "probe.component < entry.component"
    )
    members = _assign_components(sizes, roots).select(
        col("key.id").alias(id_col), col("component").alias("set_key")
    )
    return members, _verify_candidates(ordered_pairs, sets, min_similarity).toDF(
        "set_a", "set_b"
    )


def _prepare_shingle_sets(
    docs: DataFrame, threshold: float, width: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame, Fraction]:
    """Return each row's ``key`` and set ``size``, the candidate sets and the exact threshold."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("the threshold must be in (0, 1] and the width at least 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        document_key(id_col, text_col).alias("key"), quoted_col(text_col).alias("text")
    )
    sizes, bundles = shared_shingles(texts, width)
    return (
        sizes,
        materialize(_choose_prefixes(bundles, min_similarity), "prefixes"),
        min_similarity,
    )


def _compute_components(
    docs: DataFrame, threshold: float, width: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key``, set ``size`` and ``component`` (the component's smallest key)."""
    sizes, sets, min_similarity = _prepare_shingle_sets(
        docs, threshold, width, id_col, text_col
    )
    postings = _build_inverted_index(sets.withColumn("component", col("key")))
    roots = connected_components(
        _verify_candidates(
            _generate_candidates(_select_pivots(postings), postings),
            sets,
            min_similarity,
        )
    )

    # Within a component, documents with the same size and bundles are interchangeable.
    assigned_sets = _assign_components(
        sets.withColumn("bundles", xxhash64("bundles")), roots
    )
    distinct_sets = materialize(
        assigned_sets.dropDuplicates(["component", "size", "bundles"]), "distinct-sets"
    )
    cross_postings = materialize(
        _cross_component_entries(_build_inverted_index(distinct_sets), min_similarity),
        "contested",
    )
    posting_pairs = _generate_candidates(
        cross_postings.filter("NOT entry.majority"), cross_postings
    )
    ordered_pairs = posting_pairs.filter(
        "entry.majority OR probe.component < entry.component"
    )
    merged_roots = connected_components(
        _verify_candidates(ordered_pairs, sets, min_similarity)
    )

    remapped = lookup_join(roots, merged_roots.toDF("root", "merged"), "root", "left")
    roots = remapped.select(
        "node", coalesce("merged", "root").alias("root")
    ).unionByName(merged_roots)
    return _assign_components(sizes, roots)


def _assign_components(table: DataFrame, roots: DataFrame) -> DataFrame:
    joined = table.join(roots.withColumnRenamed("node", "key"), "key", "left")
    return joined.withColumn("component", coalesce("root", "key")).drop("root")


def _ceil_multiply(value: Column, factor: Fraction) -> Column:
    dividend = value * factor.numerator + (factor.denominator - 1)
    return call_function("div", dividend, lit(factor.denominator))


def _min_overlap(size: Column, other_size: Column, min_similarity: Fraction) -> Column:
    return _ceil_multiply(size + other_size, min_similarity / (1 + min_similarity))


def _choose_prefixes(bundles: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Compute ``bundles``, ``matches`` and ``prefix`` for documents with enough shared shingles.

    A bundle's ``remaining`` counts the document's shingles from that bundle to the end. Requiring
    m matches scans the posting lists of a longer prefix, but at most one in m postings can yield a
    candidate; verifying a candidate costs one pass over the bundles. The cost estimate assumes
    candidates are the same size as the document.
    """
    suffix_window = Window.partitionBy("key").orderBy(desc("holders"), desc("bundle"))
    min_overlap = _ceil_multiply(col("size"), min_similarity)
    same_size_overlap = _min_overlap(col("size"), col("size"), min_similarity)

    def estimate_cost(matches: int) -> Column:
        prefix_weight = least("weight", col("remaining") - same_size_overlap + matches)
        scan_cost = F.sum(greatest(prefix_weight, lit(0)) * (col("holders") - 1.0))
        cost = scan_cost + scan_cost / matches * count("*")
        estimate = struct(cost.alias("cost"), lit(matches).alias("matches"))
        return when(min_overlap >= matches, estimate)

    prefix = F.filter(
        "all", lambda bundle: bundle.remaining > min_overlap - col("matches")
    )
    sorted_bundles = sort_array(
        transform("all", lambda b: b.dropFields("holders", "remaining"))
    )
    return (
        bundles.repartition("key")
        .distinct()
        .withColumn("remaining", F.sum("weight").over(suffix_window))
        .groupBy("key", "size")
        .agg(
            F.sum("weight").alias("shared"),
            (F.sum(col("weight") * ln("holders")) / col("size")).alias("commonness"),
            least(*map(estimate_cost, _MATCH_CHOICES))["matches"].alias("matches"),
            collect_list(struct("bundle", "weight", "holders", "remaining")).alias(
                "all"
            ),
        )
        .filter(col("shared") >= min_overlap)
        .withColumns({"prefix": prefix, "bundles": sorted_bundles})
        .drop("shared", "all")
    )


def _build_inverted_index(sets: DataFrame) -> DataFrame:
    """Build an inverted index with one ``entry`` per ``bundle`` in each document's prefix."""
    entry = struct("key", "component", "size", "matches", "remaining").alias("entry")
    exploded = sets.select(
        "key", "component", "size", "matches", "commonness", inline("prefix")
    )
    return exploded.select("bundle", "weight", "holders", "commonness", entry)


def _select_pivots(postings: DataFrame) -> DataFrame:
    """Select the document with the most frequent shingles for each posting list and size band.

    This picks the least edited member of a duplicate cluster, consistently across its posting
    lists. A list may hold clusters of different set sizes, and a pivot can link only its own size.
    """
    size_band = floor(log(_SIZE_BAND_RATIO, "entry.size"))
    sort_key = struct(-col("commonness"), "entry")
    return postings.groupBy("bundle", "holders", size_band).agg(
        F.min(sort_key)["entry"].alias("entry")
    )


def _cross_component_entries(
    postings: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return postings of multi-component lists, flagging each list's ``majority`` component.

    A posting is pruned if too few shingles remain to match even the smallest document in its list.
    """
    bundle_stats = (
        postings.groupBy("bundle", "holders", "entry.component")
        .agg(count("*").alias("members"), F.min("entry.size").alias("smallest"))
        .groupBy("bundle", "holders")
        .agg(
            count("*").alias("components"),
            F.min("smallest").alias("smallest"),
            F.max(struct("members", "component"))["component"].alias("largest"),
        )
        .filter("components > 1")
    )
    entry = col("entry")
    min_overlap = _min_overlap(entry["size"], col("smallest"), min_similarity)
    flagged_entry = entry.withField("majority", entry.component == col("largest"))
    return (
        _salted_join(bundle_stats, postings)
        .filter(entry.remaining + entry.matches > min_overlap)
        .select("bundle", "weight", "holders", flagged_entry.alias("entry"))
    )


def _salted_join(small_side: DataFrame, postings: DataFrame) -> DataFrame:
    """Join on ``bundle``, salting long posting lists to mitigate skew."""
    num_salts = ceil(col("holders") / _POSTINGS_PER_SALT)
    replicated = small_side.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    ).drop("holders")
    salted = postings.withColumn("salt", pmod(xxhash64("entry.key"), num_salts))
    return salted.join(replicated, ["bundle", "salt"])


def _generate_candidates(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each probe with the postings for the same bundle that belong to other components."""
    joined = _salted_join(
        probes.select("bundle", "holders", col("entry").alias("probe")), postings
    )
    return joined.filter("probe.component != entry.component")


def _verify_candidates(
    posting_pairs: DataFrame, sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the components of each pair that passes the prefix filter and exact overlap check."""

    def get_pair_fields(field: str) -> list[Column]:
        return [col(side)[field] for side in ("probe", "entry")]

    min_overlap = _min_overlap(*get_pair_fields("size"), min_similarity)
    min_matches = least(*get_pair_fields("matches"))
    prefix_matches = least(
        "weight", least(*get_pair_fields("remaining")) - min_overlap + min_matches
    )
    # Order each pair canonically, since either document can be the probe in a given posting list.
    endpoints = [
        struct(f"{side}.key", f"{side}.component") for side in ("probe", "entry")
    ]
    pair = {"a": least(*endpoints), "b": greatest(*endpoints)}
    candidates = (
        posting_pairs.filter(
            (prefix_matches > 0) & (min_overlap <= least(*get_pair_fields("size")))
        )
        .groupBy(
            *(
                pair[s][name].alias(f"{s}_{name}")
                for s in pair
                for name in ("key", "component")
            ),
            min_overlap.alias("needed"),
            min_matches.alias("required"),
        )
        .agg(F.sum(prefix_matches).alias("hits"))
        .filter("hits >= required")
    )
    # Both sides of these joins come directly from a shuffle, so adaptive query execution can split
    # the skewed partition of a document that appears in many pairs.
    for side in "ab":
        full_sets = sets.select(
            col("key").alias(f"{side}_key"), col("bundles").alias(side)
        )
        candidates = candidates.join(full_sets, f"{side}_key")
    intersection = let(
        sort_array(concat("a", "b")),
        lambda merged: F.filter(merged, lambda bundle, i: bundle == get(merged, i - 1)),
    )
    verified = candidates.filter(array_sum(intersection["weight"]) >= col("needed"))
    return verified.select("a_component", "b_component")
