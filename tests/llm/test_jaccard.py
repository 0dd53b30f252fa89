import random
from collections import Counter
from itertools import combinations

import pytest

from playtally.llm import jobs
from playtally.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from tests.llm.corpus import (
    make_documents,
    preserves_clashing_columns,
    random_words,
    sample_rows,
    with_clashing_columns,
)
from tests.support import sample_dir


def reference_components(rows, threshold_pct=80, width=5):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[i : i + width]) for i in starts}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        smaller, larger = sorted((shingles[a], shingles[b]), key=len)
        if (
            smaller
            and 100 * len(smaller) >= threshold_pct * len(larger)
            and b not in components[a]
        ):
            overlap = len(smaller & larger)
            if 100 * overlap >= threshold_pct * (len(smaller) + len(larger) - overlap):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    )


def test_sample_matches_brute_force(spark):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_rows("documents")]
    actual = jobs.near_duplicate_groups(spark, sample_dir("sf0.01"))
    assert sorted(actual.collect()) == reference_components(rows)


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (55, 1)])
def test_clusters_near_threshold_match_brute_force(spark, no_broadcast, percent, width):
    rng, texts = random.Random(percent), []
    for cluster in range(8):
        original = random_words(cluster, rng.choice([12, 60, 130]))
        for _ in range(50):
            words = original[rng.randrange(6) : len(original) - rng.randrange(6)]
            for _ in range(rng.randint(1, 3 if width > 1 else len(words))):
                words[rng.randrange(len(words))] = str(
                    rng.randrange(2 if width > 1 else 40)
                )
            texts.append(" ".join(words))
    chain_words = random_words(99, 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    actual = jaccard_components(
        make_documents(spark, rows).repartition(5), percent / 100, width
    )
    assert sorted(actual.collect()) == reference_components(rows, percent, width)


def test_links_match_brute_force(spark):
    rng, texts = random.Random(0), []
    for cluster in range(4):
        for _ in range(25):
            words = random_words(cluster, 30)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(30)] = str(rng.randrange(200))
            texts.append(" ".join(words))
    rows = list(
        enumerate([*texts, texts[0].upper(), "alone", "twin", "twin", "", None])
    )
    shingles = {i: frozenset(text.lower().split()) for i, text in rows if text}
    canonical_ids = {
        i: min(j for j in shingles if shingles[j] == shingles[i]) for i in shingles
    }
    expected = [
        (a, b)
        for a, b in combinations(sorted(set(canonical_ids.values())), 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    members, links = jaccard_links(make_documents(spark, rows).repartition(3), width=1)
    assert len(expected) > len(rows)
    assert sorted(links.select("set_a.id", "set_b.id").collect()) == expected
    assert sorted(members.select("doc_id", "set_key.id").collect()) == [
        (i, canonical_ids.get(i, i)) for i, _ in rows
    ]


def test_boundary_and_edge_case_texts_match_brute_force(spark):
    long_text = " ".join(random_words(1, 800_000))
    texts = [
        None,
        "",
        " \n",
        " \n",
        "one",
        "ONE\t",
        "É",
        "é",
        "one two",
        "a b c d",
        "a b c d e",
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
        "q r s t u v w",
        "q r s t u v w x",
        "z z z z z z z z",
        "z z z z z",
        long_text,
        long_text + " tail",
    ]
    rows = list(enumerate(texts, -3))
    assert sorted(
        jaccard_components(make_documents(spark, rows)).collect()
    ) == reference_components(rows)


def test_handles_null_and_duplicate_ids_extra_columns_and_empty_input(spark):
    rows = [
        (None, "a"),
        (7, "a"),
        (7, "a"),
        (7, "b"),
        (None, "c"),
        (9, None),
        (9, None),
        (10, None),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    assert Counter(jaccard_components(docs).collect()) == Counter(
        [
            (None, 1, 7),
            (7, 1, 7),
            (7, 1, 7),
            (7, 1, 7),
            (None, 1, None),
            (9, 0, 9),
            (9, 0, 9),
            (10, 0, 10),
        ]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and preserves_clashing_columns(
        deduplicated
    )
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        set(rows) - {(None, "a")}
    )
    assert drop_near_duplicates(docs.limit(0)).count() == 0
