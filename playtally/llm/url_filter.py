"""Classify URLs against rules and a blocklist using Bloom filter cascades instead of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    isnull,
    left,
    length,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from playtally.functions.names import quoted_col
from playtally.llm.bloom_cascade import (
    MAX_CASCADE_BYTES,
    CascadeTooLarge,
    build_cascade,
)
from playtally.llm.expressions import pack_rows, unpack_rows, with_pushdown_barrier
from playtally.operators.joins import lookup_join
from playtally.scratch import materialize


def extract_host(url: Column) -> Column:
    """Extract the host after the first ``://``, up to a ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    url_col: str = "url",
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add each page's ``host``, ``path``, ``rule``, ``verdict`` and ``listed_domain``.

    ``rules`` has the columns ``host``, ``path`` (empty or starting with ``/``) and ``verdict``
    (``allow`` or ``block``). A rule matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest matching rule applies and is reported as its host plus path. Ties
    go to the longer host, and a rule with both verdicts blocks. If no rule matches, a URL is
    blocked when its host is a ``domain`` in ``blocklist`` or a subdomain of one.

    The cascades are built over every lookup key for these pages, so results are exact. Pages are
    not shuffled, so host skew has no effect. A list whose cascade would exceed ``max_bytes`` falls
    back to a join with hot hosts salted, which gives the same results.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Rules and
    domains containing nulls are ignored. Duplicate rows get identical results, empty input returns
    an empty DataFrame, and output columns overwrite input columns of the same name.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"])
    rules = rules.withColumn("key", concat(_lower_ascii(col("host")), "path"))
    blocklist = blocklist.select(_lower_ascii(col("domain")).alias("key")).dropna()
    rule_stats = rules.agg(_max_label_count("host"), collect_set(length("path")))
    max_rule_labels, path_lengths = rule_stats.first()
    (max_domain_labels,) = blocklist.agg(_max_label_count("key")).first()

    url, host = col("url"), col("host")
    urls = with_pushdown_barrier(
        pack_rows(pages, url=quoted_col(url_col)),
        host=extract_host(url),
        path=extract_path(url),
    )
    rule_keys = _candidate_rule_keys(
        _domain_suffixes(host, max_rule_labels), col("path"), path_lengths
    )
    domains = _domain_suffixes(host, max_domain_labels)
    lookups = {
        "rule": (rule_keys, rules, urls.select(explode(rule_keys).alias("key"))),
        "blocking_rule": (array("rule"), rules.filter("verdict = 'block'"), rules),
        "listed_domain": (
            domains,
            blocklist,
            urls.select(explode(domains).alias("key")),
        ),
    }
    matched = urls
    for output_col, (keys, lookup, universe) in lookups.items():
        matched = _with_longest_match(
            matched, output_col, keys, lookup, universe, max_bytes
        )

    blocked_by = when(isnull("rule"), col("listed_domain")).otherwise(
        col("blocking_rule")
    )
    classified = matched.withColumn(
        "verdict", when(isnull(blocked_by), "allow").otherwise("block")
    )
    output_cols = ("host", "path", "rule", "verdict", "listed_domain")
    return unpack_rows(classified, {name: col(name) for name in output_cols})


def _with_longest_match(
    urls: DataFrame,
    output_col: str,
    keys: Column,
    lookup: DataFrame,
    universe: DataFrame,
    max_bytes: int,
) -> DataFrame:
    """Add ``output_col`` with the longest of each row's ``keys`` found in ``lookup``, or null."""
    try:
        cascade = build_cascade(lookup, universe, max_bytes)
    except CascadeTooLarge:
        return _join_longest_match(urls.withColumn("keys", keys), output_col, lookup)
    matches = F.filter(keys, lambda key: cascade.contains(key))
    return with_pushdown_barrier(urls, **{output_col: _longest_key(matches)})


def _join_longest_match(
    urls: DataFrame, output_col: str, lookup: DataFrame
) -> DataFrame:
    """Replace ``keys`` with its longest match, looking up each distinct array only once."""
    candidates = (
        urls.select("keys")
        .distinct()
        .select("*", posexplode("keys").alias("place", "key"))
    )
    longest = (
        lookup_join(
            materialize(candidates, "asked"), lookup.select("key").distinct(), "key"
        )
        .groupBy("keys")
        .agg(max_by("key", struct(length("key"), "place")).alias(output_col))
    )
    return lookup_join(urls, materialize(longest, "listed"), "keys", "left").drop(
        "keys"
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _max_label_count(host_col: str) -> Column:
    return coalesce(F.max(size(split(host_col, r"\."))), lit(1))


def _domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the domain suffixes of ``host`` with 1 to ``max_labels`` labels, shortest first."""
    depths = sequence(lit(-1), lit(-max_labels))
    suffixes = transform(
        depths, lambda n: call_function("substring_index", host, lit("."), n)
    )
    return array_distinct(suffixes)


def _candidate_rule_keys(
    domains: Column, path: Column, path_lengths: Sequence[int]
) -> Column:
    """Return every combination of domain and path prefix that a matching rule could have."""
    prefix_lengths = F.filter(
        lit(sorted(path_lengths)).cast("array<int>"), lambda n: n <= length(path)
    )

    def append_path_prefixes(domain: Column) -> Column:
        return transform(prefix_lengths, lambda n: concat(domain, left(path, n)))

    return flatten(transform(domains, append_path_prefixes))


def _longest_key(keys: Column) -> Column:
    """Return the longest key, or null if there are none. Ties go to the later key."""
    ranked = transform(keys, lambda key, i: struct(length(key), i, key.alias("key")))
    return array_max(ranked)["key"]
