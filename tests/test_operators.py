"""Tests that skew-safe operators return the same results as their standard equivalents."""

from __future__ import annotations

import random
from datetime import timedelta
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id, xxhash64

from playtally.audience.sessions import listening_sessions
from playtally.operators import skew
from playtally.operators.joins import fits_broadcast, lookup_join
from playtally.operators.quantiles import weighted_percentiles
from playtally.operators.ranking import with_global_row_number
from playtally.operators.sequences import consecutive_play_pairs, same_track_runs
from playtally.scratch import materialize, scratch_dir
from playtally.sources.tables import read_plays, read_plays_and_catalogue
from tests.support import assert_same_rows, time_at, play_log, sorted_rows, make_table


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    keys = ["hot"] * 200 + [None] * 50 + [str(i) for i in range(50)]
    facts = make_table(spark, "id int, key string", list(enumerate(keys)))
    dimension = make_table(
        spark, "key string, n int", [("hot", 1), ("hot", 2), ("7", 3), (None, 4)]
    )
    assert not fits_broadcast(dimension)
    assert_same_rows(
        lookup_join(facts, dimension, "key", how), facts.join(dimension, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, no_broadcast, settings
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    facts = spark.range(30_000).selectExpr("id AS seq", "if(id < 10000, 0, id) AS key")
    joined = lookup_join(facts, spark.range(30_000).toDF("key"), "key")
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3_000


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_hot_key_threshold_is_quarter_of_mean_partition_size(spark):
    keys = make_table(
        spark,
        "k int",
        [(key,) for key in [0] * 1000 + [None] * 100 + [*range(1, 2101)]],
    )
    assert list(skew.KeySkewStats(keys).hot(["k"]).values()) == [10]
    assert skew.KeySkewStats(keys.limit(0)).hot(["k"]) == {}
    weighted_stats = skew.KeySkewStats(
        keys.groupBy("k").count(), expected=["count"], weight="count"
    )
    assert weighted_stats.hot(["k"]) == skew.KeySkewStats(keys).hot(["k"])


def assert_same_for_any_hot_keys(monkeypatch, compute) -> None:
    def mark_all_keys_hot(stats, keys):
        return {row[0]: 2 for row in stats._table.select(xxhash64(*keys)).collect()}

    results = []
    for hot_keys_stub in (mark_all_keys_hot, lambda stats, keys: {}):
        monkeypatch.setattr(skew.KeySkewStats, "hot", hot_keys_stub)
        results.append(compute())
    assert_same_rows(*results)


@pytest.mark.parametrize("seconds", [1, 120, 3600])
def test_time_sliced_ordering_matches_full_history_ordering(
    spark, odd_dir, monkeypatch, seconds
):
    plays = read_plays(spark, odd_dir)
    slice_length = timedelta(seconds=seconds)
    one_minute = timedelta(minutes=1)
    assert_same_for_any_hot_keys(
        monkeypatch, lambda: consecutive_play_pairs(plays, slice_length=slice_length)
    )
    assert_same_for_any_hot_keys(
        monkeypatch, lambda: same_track_runs(plays, one_minute, 2, slice_length)
    )


def test_sessions_from_time_buckets_match_sessions_from_plays(
    spark, odd_dir, monkeypatch
):
    inputs = read_plays_and_catalogue(spark, odd_dir)
    assert_same_for_any_hot_keys(monkeypatch, lambda: listening_sessions(*inputs))


def test_different_track_at_same_timestamp_ends_run(spark):
    timestamps = [time_at(seconds=offset) for offset in (-60, -30, 0, 0, 30)]
    plays = play_log(spark, [(1, track, ts) for track, ts in zip("aabaa", timestamps)])
    assert sorted_rows(same_track_runs(plays, timedelta(minutes=1), 2)) == [
        (1, "a", timestamps[0], timestamps[1], 2),
        (1, "a", timestamps[3], timestamps[4], 2),
    ]


@pytest.mark.parametrize("bucket_widths", [(), (64,), (2**30, 256, 8, 0.5)])
def test_weighted_percentiles(spark, bucket_widths):
    rng = random.Random(5)
    percentiles = (0, 1, 50, 95, 100)
    weights = {value: rng.randint(1, 30) for value in rng.sample(range(-500, 500), 200)}
    rows = [("many", *pair) for pair in weights.items()] + [("one", 7, 1)]
    histogram = make_table(spark, "name string, value bigint, n bigint", rows)
    values = np.repeat(list(weights), list(weights.values()))
    result = weighted_percentiles(
        histogram, "name", "value", "n", percentiles, bucket_widths
    )
    assert sorted_rows(result) == [
        ("many", pct, len(values), np.percentile(values, pct, method="inverted_cdf"))
        for pct in percentiles
    ] + [("one", pct, 1, 7) for pct in percentiles]


def test_global_row_numbers_span_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = with_global_row_number(spark.range(1000), [desc("id")], "position")
    assert sorted_rows(numbered) == [(id_, 1000 - id_) for id_ in range(1000)]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "test")


def test_lookup_join_salts_facts_with_nested_map_column(spark, no_broadcast):
    facts = spark.range(100).selectExpr(
        "0 AS key", "struct(map('seq', id) AS tags) AS details"
    )
    joined = lookup_join(
        facts, spark.sql("SELECT 0 AS key, 'hot' AS label"), "key"
    ).collect()
    assert sorted((row.details.tags["seq"], row.label) for row in joined) == [
        (seq, "hot") for seq in range(100)
    ]
