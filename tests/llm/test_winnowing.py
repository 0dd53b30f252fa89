import random
from collections import Counter

import pytest

from playtally.llm import jobs
from playtally.llm.winnowing import delete_repeated_runs, drop_repeated_runs
from tests.llm.corpus import (
    make_documents,
    preserves_clashing_columns,
    sample_rows,
    with_clashing_columns,
)
from tests.support import sample_dir


def reference_delete_repeated_runs(rows, min_lines=3, min_words=50):
    """Deduplicate by brute force, checking every run of lines against all earlier runs."""
    seen_hashes, results = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_lines = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        removed_line_nos = set()
        for start, (first_line_no, _) in enumerate(nonblank_lines):
            run_hash, n_words = 0, 0
            for n_lines, (last_line_no, line) in enumerate(nonblank_lines[start:], 1):
                run_hash = hash((run_hash, line))
                n_words = n_words + len(line.split())
                if run_hash in seen_hashes and (
                    n_lines >= min_lines or n_words >= min_words
                ):
                    removed_line_nos.update(range(first_line_no, last_line_no + 1))
                seen_hashes.add(run_hash)
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if line_no not in removed_line_nos
        ]
        results.append((doc_id, "\n".join(retained_lines), len(removed_line_nos)))
    return results


def test_sample_matches_brute_force(spark):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_rows("documents")]
    assert sorted(
        jobs.deduplicated_lines(spark, sample_dir("sf0.01")).collect()
    ) == reference_delete_repeated_runs(rows, 2, 2)
    long_runs_removed = delete_repeated_runs(
        make_documents(spark, rows).select("doc_id", "text"), 3, 50
    )
    assert sorted(long_runs_removed.collect()) == reference_delete_repeated_runs(rows)


def test_removes_duplicate_sentences_and_line_pairs(spark):
    rows = [
        (1, "Sign up for our letter.\nHome\nImprint\nRead more"),
        (2, "first\nSign up for our letter.\nsecond\nRead more"),
        (3, "Home\nImprint\nthird\nHome"),
    ]
    actual = delete_repeated_runs(make_documents(spark, rows).select("doc_id", "text"))
    expected = [(*rows[0], 0), (2, "first\nsecond", 2), (3, "third\nHome", 2)]
    assert sorted(actual.collect()) == expected


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 9), (3, 5), (5, 8)])
def test_low_cardinality_lines_match_brute_force(
    spark, no_broadcast, min_lines, min_words
):
    rng = random.Random(min_lines)
    lines = [
        "",
        " \r",
        "a",
        " a\r",
        "b",
        "c",
        "d e",
        "f g h",
        "i j k l m",
        *map(str, range(4)),
    ]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for i in range(300)]
    actual = delete_repeated_runs(
        make_documents(spark, rows).select("doc_id", "text"), min_lines, min_words
    )
    assert sorted(actual.collect()) == reference_delete_repeated_runs(
        rows, min_lines, min_words
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(60_000)))
    rows = [
        (None, "a\nb\nc\nmine"),
        (2, "a\nb\nc"),
        (2, "a\nb\nc"),
        (3, "\na\n\nb\nc\n"),
        (4, None),
        (5, ""),
        (6, f"{long_text}\nmiddle\n{long_text}"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduplicated = drop_repeated_runs(docs).cache()
    assert deduplicated.columns == docs.columns and preserves_clashing_columns(
        deduplicated
    )
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [(None, "mine"), *rows[1:3], *rows[4:6], (6, f"{long_text}\nmiddle")]
    )
    assert delete_repeated_runs(docs.limit(0)).count() == 0
