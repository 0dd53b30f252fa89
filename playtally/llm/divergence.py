"""Quality filters based on length, repetition and divergence from a reference language profile.

Prose in a given language has a stable distribution of character classes and common words. Menus,
tables, all-caps text and noise do not. Each document's two histograms are compared with references
by Jensen-Shannon distance, which ranges from 0 for identical histograms to 1 for disjoint ones.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    arrays_zip,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    flatten,
    from_json,
    greatest,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    median,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from playtally.functions.names import quoted_col
from playtally.llm.expressions import (
    SPACE,
    array_sum,
    let,
    pack_rows,
    unpack_rows,
    with_pushdown_barrier,
    split_words,
)
from playtally.scratch import materialize

# Lowercase, line breaks and other whitespace, uppercase, caseless letters, digits and sentence
# punctuation. The histogram has two extra bins: plain spaces first and all other characters last.
_CHARACTER_CLASSES = (
    r"\p{Ll}",
    rf"[{SPACE}\p{{Z}}]",
    r"\p{Lu}",
    r"[\p{L}\p{M}]",
    r"\p{N}",
    r"""[.,;:?¿'"()、。，\p{Pd}\p{Pi}\p{Pf}]""",
)
_CLASS_BINS = len(_CHARACTER_CLASSES) + 2
# Prose in any language has few uppercase letters, digits and symbols, and some frequent words.
_MAX_MARKED_SHARE = 0.2
_MIN_COMMON_SHARE = 0.05
_SYMBOL = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 3
_REFERENCE_TYPE = (
    "array<struct<language: string, class_shares: array<double>,"
    " words: array<string>, word_shares: array<double>>>"
)
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for a language. The last ``word_shares`` bin is all other words."""

    language: str
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated n-grams. Each distance check applies only to
    texts with at least ``class_guard`` or ``word_guard`` words, respectively. Its threshold is
    relaxed by ``noise_allowance`` times the divergence expected from sampling noise at that length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.15
    max_word_distance: float = 0.25
    class_guard: int = 40
    word_guard: int = 80
    noise_allowance: float = 2.0


def fit_references(
    docs: DataFrame,
    num_common_words: int = 20,
    min_documents: int = 5,
    min_characters: int = 5_000,
    text_col: str = "text",
    language_col: str = "lang",
) -> list[LanguageReference]:
    """Fit a reference for each language from all of its non-blank documents.

    Each character class uses its median share across documents, which is robust to low-quality
    outliers. The common words are the most frequent ones of any length, with ties broken in
    lexicographic order.

    A language gets a reference if it meets ``min_documents`` and ``min_characters``, regardless of
    the size of other languages. References that do not look like prose are discarded, so noise is
    not validated against itself. If no language qualifies, all documents are pooled. The pool and
    null languages are labelled "". Returns an empty list if the corpus has no words.
    """
    texts = docs.select(
        _language(language_col).alias("language"), quoted_col(text_col).alias("text")
    )
    texts = texts.filter(col("text").rlike(f"[^{SPACE}]"))
    references = _fit(texts, num_common_words, min_documents, min_characters)
    pooled_texts = texts.withColumn("language", lit(""))
    return list(filter(_is_prose, references)) or _fit(
        pooled_texts, num_common_words, 1, 1
    )


def _is_prose(reference: LanguageReference) -> bool:
    """Check for a prose-like profile. Caseless scripts need no common words: some omit spaces."""
    _, lower, _, upper, caseless, digits, _, symbols = reference.class_shares
    has_words = caseless > lower or sum(reference.word_shares[:-1]) >= _MIN_COMMON_SHARE
    return has_words and upper + digits + symbols <= _MAX_MARKED_SHARE


def _fit(
    texts: DataFrame, num_common_words: int, min_documents: int, min_characters: int
) -> list[LanguageReference]:
    has_enough_data = (F.count("*") >= min_documents) & (
        F.sum(length("text")) >= min_characters
    )
    # Rounding limits the exact median to about a thousand distinct values.
    medians = [median(F.round(col("shares")[i], 3)) for i in range(_CLASS_BINS)]
    class_shares = dict(
        with_pushdown_barrier(texts, shares=_class_shares(col("text")))
        .groupBy("language")
        .agg(array(*medians).alias("shares"), has_enough_data.alias("enough"))
        .filter("enough")
        .drop("enough")
        .collect()
    )

    word_counts = materialize(
        texts.filter(col("language").isin(list(class_shares)))
        .select("language", explode(split_words(col("text"))).alias("word"))
        .groupBy("language", "word")
        .count(),
        "word-counts",
    )
    totals = dict(word_counts.groupBy("language").sum("count").collect())
    rank = row_number().over(
        Window.partitionBy("language").orderBy(desc("count"), "word")
    )
    ranked = word_counts.filter(col("word").rlike(r"\A[\p{L}\p{M}]+\z")).withColumn(
        "rank", rank
    )
    top_words = {language: {} for language in sorted(class_shares)}
    for row in sorted(
        ranked.filter(col("rank") <= num_common_words).collect(), key=lambda r: r.rank
    ):
        top_words[row.language][row.word] = row["count"]
    return [
        LanguageReference(
            language,
            _normalize(class_shares[language]),
            list(counts),
            _normalize([*counts.values(), totals[language] - sum(counts.values())]),
        )
        for language, counts in top_words.items()
    ]


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add the following quality columns to ``docs``, replacing any with the same name.

    - ``n_words`` and ``word_chars``: the word count and the total code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``base_failed``: whether the text is too short or too repetitive.
    - ``kept``: whether the text passes the base rules and both distance checks.
    - ``nearest_language``, ``class_distance`` and ``word_distance``: the reference with the lowest
      total distance, so mislabelled rows are unaffected. Ties go to the language that sorts first.

    Null or empty text has counts of 0 and null distances, and fails the base rules. The document's
    language label is ignored, so text in a language without a reference must be close to another
    reference. Rows are evaluated independently, without a shuffle and in O(n log n) time for n
    words, so duplicate rows get identical results.
    """
    scored = _add_quality_columns(docs, references, thresholds, text_col)
    output_cols = (
        *_COUNTS,
        "base_failed",
        "kept",
        "nearest_language",
        "class_distance",
        "word_distance",
    )
    return unpack_rows(scored, {name: col(name) for name in output_cols})


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their columns unchanged."""
    return unpack_rows(
        _add_quality_columns(docs, references, thresholds, text_col).filter("kept"), {}
    )


def _add_quality_columns(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds,
    text_col: str,
) -> DataFrame:
    text = col("text")
    words = col("words")
    n_words = col("n_words")
    packed = pack_rows(docs, text=coalesce(quoted_col(text_col), lit("")))
    position_bits = ceil(log2(size(words) + 1)).cast("int")
    tokenized = with_pushdown_barrier(
        with_pushdown_barrier(packed, words=split_words(text)), place_bits=position_bits
    )
    metrics = with_pushdown_barrier(
        tokenized.withColumn(
            "phrases", _positional_ngram_hashes(words, col("place_bits"))
        ),
        n_words=size(words).cast("long"),
        word_chars=length(array_join(words, "")).cast("long"),
        n_symbols=regexp_count(text, lit(_SYMBOL)).cast("long"),
        n_dup_lines=_count_duplicate_lines(text).cast("long"),
        n_repeat_words=_count_repeated_words(words, col("phrases"), col("place_bits")),
        nearest=when(size(words) > 0, _nearest_reference(text, words, references)),
    ).select(
        "*",
        "nearest.nearest_language",
        "nearest.class_distance",
        "nearest.word_distance",
    )

    def is_outlier(
        distance_col: str, max_distance: float, num_bins: int, min_words: int
    ) -> Column:
        # Sampling noise gives n samples over k bins a divergence of about (k - 1) / (8 n ln 2).
        # Characters within a word are correlated, so n is the word count for both histograms.
        sampling_noise = try_divide(lit((num_bins - 1) / (8 * math.log(2))), n_words)
        exceeds_threshold = col(distance_col) > sqrt(
            max_distance**2 + thresholds.noise_allowance * sampling_noise
        )
        return coalesce((n_words >= min_words) & exceeds_threshold, lit(False))

    word_bins = max((len(reference.word_shares) for reference in references), default=1)
    is_class_outlier = is_outlier(
        "class_distance",
        thresholds.max_class_distance,
        _CLASS_BINS,
        thresholds.class_guard,
    )
    is_word_outlier = is_outlier(
        "word_distance", thresholds.max_word_distance, word_bins, thresholds.word_guard
    )
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    passed = ~base_failed & ~is_class_outlier & ~is_word_outlier
    return metrics.withColumns({"base_failed": base_failed, "kept": passed})


def _language(language_col: str) -> Column:
    return coalesce(quoted_col(language_col).cast("string"), lit(""))


def _normalize(values: Sequence[float]) -> list[float]:
    total = sum(values)
    return [value / total if total else 1 / len(values) for value in values]


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )
    return let(lines, lambda values: size(values) - size(array_distinct(values)))


def _windows(values: Column, width: int) -> Column:
    """Return sliding windows of ``width`` values, as structs with fields named by offset."""
    count = greatest(size(values) - (width - 1), lit(0))
    return arrays_zip(
        *(F.slice(values, i + 1, count).alias(str(i)) for i in range(width))
    )


def _positional_ngram_hashes(words: Column, position_bits: Column) -> Column:
    """Hash each n-gram, store its offset in the low bits, and sort to make duplicates adjacent."""

    def hash_with_position(ngram: Column, start: Column) -> Column:
        return call_function("shiftleft", xxhash64(ngram), position_bits).bitwiseOR(
            start
        )

    return sort_array(
        transform(_windows(words, _REPEAT_NGRAM_SIZE), hash_with_position)
    )


def _count_repeated_words(
    words: Column, ngram_hashes: Column, position_bits: Column
) -> Column:
    """Count the words in repeated n-grams, given the output of :func:`_positional_ngram_hashes`."""
    position_mask = call_function("shiftleft", lit(1), position_bits) - 1

    def has_same_hash(pair: Column) -> Column:
        return (
            call_function("shiftright", pair["0"].bitwiseXOR(pair["1"]), position_bits)
            == 0
        )

    def extract_offsets(pair: Column) -> Column:
        return array(
            *(pair[side].bitwiseAND(position_mask).cast("int") for side in "01")
        )

    def has_same_words(offsets: Column) -> Column:
        first, second = (
            F.slice(words, offsets[side] + 1, _REPEAT_NGRAM_SIZE) for side in (0, 1)
        )
        return first == second

    def count_covered_words(offsets: Column) -> Column:
        width = lit(_REPEAT_NGRAM_SIZE)
        span_lengths = transform(
            _windows(offsets, 2), lambda pair: least(pair["1"] - pair["0"], width)
        )
        return array_sum(span_lengths) + when(size(offsets) > 0, width).otherwise(0)

    duplicate_pairs = F.filter(
        transform(F.filter(_windows(ngram_hashes, 2), has_same_hash), extract_offsets),
        has_same_words,
    )
    return let(
        sort_array(array_distinct(flatten(duplicate_pairs))), count_covered_words
    )


def _class_shares(text: Column) -> Column:
    """Compute each character class's share. Each pass scans only the still unmatched characters."""

    def count_classes(
        previous: Column, remaining: Column, classes: Sequence[str]
    ) -> Column:
        remaining_counts = array(length(remaining))
        if classes:
            stripped = regexp_replace(remaining, classes[0] + "+", "")
            remaining_counts = let(
                stripped, lambda bound: count_classes(remaining, bound, classes[1:])
            )
        return concat(array(length(previous) - length(remaining)), remaining_counts)

    histogram = let(
        replace(text, lit(" ")),
        lambda remaining: count_classes(text, remaining, _CHARACTER_CLASSES),
    )
    return let(length(text), lambda n: transform(histogram, lambda count: count / n))


def _nearest_reference(
    text: Column, words: Column, references: Sequence[LanguageReference]
) -> Column:
    reference_array = from_json(
        lit(json.dumps([asdict(r) for r in references])), _REFERENCE_TYPE
    )
    vocabulary = sorted({word for reference in references for word in reference.words})

    def count_words(common_words: Column) -> Column:
        # Searching one string for a word is several times faster than searching an array.
        def count_occurrences(padded_text: Column, word: Column) -> Column:
            shortened = replace(padded_text, concat(lit(" "), word, lit(" ")), word)
            return struct(
                word, (octet_length(padded_text) - octet_length(shortened)) / 2
            )

        padded_text = concat(lit(" "), array_join(common_words, "  "), lit(" "))
        distinct_words = array_distinct(common_words)
        return map_from_entries(
            let(
                padded_text,
                lambda s: transform(distinct_words, lambda w: count_occurrences(s, w)),
            )
        )

    def compute_distances(profile: Column, reference: Column) -> Column:
        shares = transform(
            reference.words, lambda w: zeroifnull(profile.tally[w]) / size(words)
        )
        word_shares = let(
            shares, lambda values: array_append(values, 1 - array_sum(values, "double"))
        )
        distances = array(
            _jensen_shannon(profile.class_shares, reference.class_shares),
            _jensen_shannon(word_shares, reference.word_shares),
        )
        return let(
            distances,
            lambda pair: struct(
                (pair[0] + pair[1]).alias("total"),
                reference.language.alias("nearest_language"),
                pair[0].alias("class_distance"),
                pair[1].alias("word_distance"),
            ),
        )

    histograms = struct(
        _class_shares(text).alias("class_shares"),
        let(F.filter(words, lambda word: word.isin(vocabulary)), count_words).alias(
            "tally"
        ),
    )
    return let(
        histograms,
        lambda profile: array_min(
            transform(reference_array, lambda r: compute_distances(profile, r))
        ),
    )


def _jensen_shannon(first: Column, second: Column) -> Column:
    """Compute the Jensen-Shannon distance between two histograms that each sum to one."""

    def weighted_log(probability: Column) -> Column:
        return coalesce(probability * log2(probability), lit(0.0))

    def divergence_term(p: Column, q: Column) -> Column:
        return weighted_log(p) + weighted_log(q) - weighted_log(p + q)

    divergence = 1 + array_sum(zip_with(first, second, divergence_term), "double") / 2
    return sqrt(greatest(divergence, lit(0.0)))
