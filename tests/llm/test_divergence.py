import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from playtally.llm import jobs
from playtally.llm.divergence import (
    LanguageReference,
    QualityThresholds,
    drop_low_quality,
    fit_references,
    evaluate_quality,
)
from tests.llm.corpus import (
    make_documents,
    preserves_clashing_columns,
    random_words,
    sample_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import sample_dir

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    ]


def make_prose(seed, stopwords=("the", "of", "and"), length=300):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(stopwords) if rng.random() < 0.3 else w
        for w in random_words(seed, length)
    )


def make_low_quality_texts(seed):
    # Synthetic low-quality text: all caps, symbol noise and gibberish.
    text = make_prose(seed)
    return [text.upper(), text.replace(" ", "### "), " ".join(random_words(seed, 300))]


def kept_ids(docs):
    return sorted(
        row.doc_id for row in drop_low_quality(docs, fit_references(docs)).collect()
    )


def test_edge_case_counts_match_reference(spark):
    texts = [
        None,
        "",
        " \t\n\v\f\r ",
        "a b c",
        "a a a a",
        "a b c x a b c",
        "a b c a b c a b",
        "x\n\nx\n \n \nx\r\nx",
        "𝄞é b #*$%&|<> \x00",
        " ".join(random_words(1, 150_000) + random_words(1, 60_000)),
    ]
    docs = make_documents(spark, list(enumerate(texts)) * 2)
    for row in evaluate_quality(docs, fit_references(docs)).drop("text").collect():
        assert [row[name] for name in COUNT_COLUMNS] == reference_counts(
            texts[row.doc_id]
        )
        assert row.kept is False


def test_sample_counts_are_exact_and_predictions_match_labels(spark):
    results_by_id = {
        r.doc_id: r
        for r in jobs.document_quality(spark, sample_dir("sf0.01")).collect()
    }
    for doc in sample_rows("documents"):
        assert [
            results_by_id[doc["doc_id"]][name] for name in COUNT_COLUMNS
        ] == reference_counts(doc["text"])
    for quality, min_recall in ((1, 0.99), (0, 0.85)):
        rows = [
            results_by_id[r["doc_id"]]
            for r in sample_rows("labels")
            if r["quality"] == quality
        ]
        matches = [row.kept == quality for row in rows if not row.base_failed]
        assert sum(matches) >= min_recall * len(matches)


def test_distances_are_jensen_shannon(spark):
    reference = LanguageReference("en", [0, 0, 0, 1, 0, 0, 0, 0], ["the"], [0.5, 0.5])
    row = evaluate_quality(make_documents(spark, [(1, "the")]), [reference]).first()
    assert row.class_distance == pytest.approx(1.0)
    assert row.word_distance == pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3)))


def test_drops_only_low_quality_text_regardless_of_language_label(spark):
    german_stopwords = ("der", "die", "und")
    corpus = [(i, make_prose(i)) for i in range(20)] + [
        (i, make_prose(i, german_stopwords), "de") for i in range(20)
    ]
    references = fit_references(make_documents(spark, corpus))
    cases = [
        (1, make_prose(101)),
        (2, make_prose(102, german_stopwords)),
        (3, make_prose(103).upper(), None),
        (4, make_prose(104).upper()),
        (5, make_prose(105).replace(" ", "### ")),
        (6, " ".join(random_words(106, 300))),
    ]
    docs = make_documents(spark, cases)
    assert sorted(
        row.doc_id for row in drop_low_quality(docs, references).collect()
    ) == [1, 2]
    lenient_thresholds = QualityThresholds(class_guard=301, word_guard=301)
    assert drop_low_quality(docs, references, lenient_thresholds).count() == len(cases)


def test_drops_only_low_quality_text_for_rare_languages(spark):
    majority_rows = [(-1, make_prose(i, length=20)) for i in range(10_000)]
    prose_rows = [(i, make_prose(i, ("yr", "ac", "yn")), "cy") for i in range(5)]
    prose_rows += [(5, make_prose(5), "eng"), (6, make_prose(6), None)]
    low_quality_rows = [
        (7, text, lang) for text in make_low_quality_texts(7) for lang in ("xx", None)
    ]
    assert kept_ids(
        make_documents(spark, majority_rows + prose_rows + low_quality_rows)
    ) == list(range(7))


def test_language_with_only_low_quality_text_is_not_used_as_reference(spark):
    prose_rows = [(i, make_prose(i)) for i in range(10)]
    low_quality_rows = [
        (i, text, f"x{kind}")
        for i in range(10, 20)
        for kind, text in enumerate(make_low_quality_texts(i))
    ]
    assert kept_ids(make_documents(spark, prose_rows + low_quality_rows)) == list(
        range(10)
    )


def test_languages_are_pooled_if_none_has_enough_text(spark):
    texts = [*map(make_prose, range(8)), *make_low_quality_texts(8)]
    docs = make_documents(spark, [(i, text, f"x{i}") for i, text in enumerate(texts)])
    assert kept_ids(docs) == list(range(8))


def test_reference_includes_long_stopwords(spark):
    stopwords = ("kuitenkin", "esimerkiksi", "ja")
    docs = make_documents(
        spark, [(i, make_prose(i, stopwords), "fi") for i in range(10)]
    )
    (reference,) = fit_references(docs)
    assert set(reference.words[:3]) == set(stopwords)


def test_handles_extra_columns_null_ids_and_empty_input(spark):
    docs = with_clashing_columns(
        make_documents(spark, [(None, make_prose(1), None, None)])
    )
    result = evaluate_quality(docs.withColumn("KEPT", lit("old")), fit_references(docs))
    assert preserves_clashing_columns(result) and result.first().kept is True
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    assert fit_references(docs.limit(0)) == []
    assert drop_low_quality(docs, []).collect() == docs.collect()
    assert evaluate_quality(docs.limit(0), []).count() == 0
