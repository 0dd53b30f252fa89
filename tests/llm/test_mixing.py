from collections import Counter, defaultdict

import pytest

from playtally.llm import jobs
from playtally.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tests.llm.corpus import (
    make_documents,
    preserves_clashing_columns,
    sample_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import sample_dir, make_table


def reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets, remaining = {}, sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            remaining -= targets[source]
            del weights[source]


def assert_meets_targets(plan, rows):
    source_sizes = Counter()
    plan_by_source = defaultdict(list)
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    for row in plan:
        plan_by_source[row.source].append(row)
    assert Counter((r.doc_id, r.size) for r in plan) == Counter(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    for source, target in reference_targets(source_sizes).items():
        source_rows = plan_by_source[source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                source_sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.copies * row.size <= 3 * row.size
            assert row.size == 0 or abs(row.copies - target / source_sizes[source]) < 1


def test_sample_sources_meet_their_targets(spark):
    rows = [
        (d["doc_id"], d["text"], d["lang"], d["source"])
        for d in sample_rows("documents")
    ]
    assert_meets_targets(jobs.source_mix(spark, sample_dir("sf0.01")).collect(), rows)


def test_deep_tree_with_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [
        (i, "w " * (1 + i % 7), "en", ["hot", "hot", "Z", "é", None][i % 5])
        for i in range(600)
    ]
    rows += [
        (600, None, None, "silent"),
        (601, "", "en", "hot"),
        (None, "a b", "en", "tiny"),
        (None, "a b", "en", "tiny"),
        (7, "w " * 5_000, "en", ""),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    plan = plan_mix(docs, weights, fan_in=6)
    assert_meets_targets(plan.collect(), rows)
    assert Counter(
        plan_mix(docs.repartition(5), weights, fan_in=6).collect()
    ) == Counter(plan.collect())

    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns and preserves_clashing_columns(mixed)
    assert Counter(r.doc_id for r in mixed.collect()) == Counter(
        row.doc_id for row in plan.collect() for _ in range(row.copies)
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = make_documents(spark, [(i, "w " * (1 + 19 * (i % 2))) for i in range(8_000)])
    weights = make_table(spark, "source string, weight double", [("web", 1.0)])
    rates_by_size = dict(
        plan_mix(docs, weights, budget=0.3).groupBy("size").avg("copies").collect()
    )
    assert rates_by_size == {
        1: pytest.approx(0.3, abs=0.03),
        20: pytest.approx(0.3, abs=0.03),
    }


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert (
        apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))).count()
        == 0
    )
