"""Deduplicate runs of lines across the corpus by winnowing over line hashes.

A window is a sequence of lines just long enough to qualify as a run, and its minimum line hash is
its fingerprint. Identical runs therefore always share a fingerprint at the same offset. See
Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).

Each occurrence of a recurring fingerprint is extended in both directions, and an extension is a
duplicate if it also occurs at an earlier position. All occurrences are compared in one aggregation,
so even a line found in a third of the corpus needs no pairwise comparisons. Overlapping duplicates
are merged to recover the full repeated run.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    inline,
    isnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from playtally.functions.names import quoted_col
from playtally.llm.batches import BatchTransform, apply_batch_transforms
from playtally.llm.expressions import (
    SPACE,
    array_sum,
    document_key,
    let,
    pack_rows,
    unpack_rows,
    with_pushdown_barrier,
)
from playtally.operators.joins import lookup_join
from playtally.scratch import materialize

# An anchor is a fingerprint plus the hashes and line numbers of the surrounding lines. ``starts``
# and ``lengths`` give the offset within those lines and the minimum length of each run it covers.
_ANCHORS = pa.list_(
    pa.struct(
        {
            "fingerprint": pa.int64(),
            "hashes": pa.list_(pa.int64()),
            "numbers": pa.list_(pa.int32()),
            "starts": pa.list_(pa.int32()),
            "lengths": pa.list_(pa.int32()),
        }
    )
)


def delete_repeated_runs(
    docs: DataFrame,
    min_lines: int = 2,
    min_words: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove repeated runs of lines from each document and add ``n_lines_deleted``.

    A run is a sequence of consecutive lines with at least ``min_lines`` lines or ``min_words``
    words. A line is deleted if and only if it belongs to a run that also starts at an earlier
    position, either in a document with a smaller id or in the same document. Lines are compared by
    64-bit hash after trimming whitespace. Blank lines neither count toward nor break a run, and are
    deleted only inside one. By default, the only duplicates kept are isolated single words, which
    recur by chance.

    Every input row is returned. Null and empty texts are unchanged, and a fully duplicated text
    becomes empty. Texts are never truncated. Null ids sort last, and equal ids are ordered by a
    hash of the text. Rows with the same id and text count as one document and get identical
    results. Other columns pass through unless an output column has the same name. Empty input
    returns an empty DataFrame.
    """
    deduplicated = _remove_repeated_lines(docs, min_lines, min_words, id_col, text_col)
    return unpack_rows(
        deduplicated, {text_col: col("text"), "n_lines_deleted": col("deleted")}
    )


def drop_repeated_runs(
    docs: DataFrame,
    min_lines: int = 2,
    min_words: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Like :func:`delete_repeated_runs`, but omit the count and drop rows that become blank."""
    deduplicated = _remove_repeated_lines(docs, min_lines, min_words, id_col, text_col)
    remaining_docs = deduplicated.where(
        (col("deleted") == 0) | col("text").rlike(f"[^{SPACE}]")
    )
    return unpack_rows(remaining_docs, {text_col: col("text")})


def _remove_repeated_lines(
    docs: DataFrame, min_lines: int, min_words: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each packed ``row`` with its deduplicated ``text`` and ``deleted`` line count."""
    if min_lines < 1 or min_words < 1:
        raise ValueError("a run must have at least one line and one word")
    packed = pack_rows(
        docs, key=document_key(id_col, text_col), text=quoted_col(text_col)
    )
    winnow = partial(_winnow_batch, min_lines, min_words)
    transform = BatchTransform(
        "text", "anchors", from_arrow_type(_ANCHORS), lambda: winnow
    )
    anchors = apply_batch_transforms(packed, [transform], keep=["key"]).select(
        "key", inline("anchors")
    )
    runs = _merge(
        _find_repeated_ranges(materialize(anchors, "fingerprints"), min_lines)
    )

    def slice_between_runs(lines: Column) -> Column:
        starts = array_prepend(F.transform("lasts", lambda last: last + 1), 0)
        ends = array_append("firsts", size(lines))
        return zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )

    text = col("row")[text_col]
    remaining_text = array_join(
        flatten(let(split(text, "\n"), slice_between_runs)), "\n"
    )
    n_deleted = array_sum(
        zip_with("firsts", "lasts", lambda first, last: last - first + 1)
    )
    return with_pushdown_barrier(
        packed.drop("text").join(runs, "key", "left"),
        text=when(isnull("firsts"), text).otherwise(remaining_text),
        deleted=coalesce(n_deleted, lit(0)),
    )


def _winnow_batch(min_lines: int, min_words: int, texts: pa.Array) -> pa.Array:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [_winnow(text or b"", min_lines, min_words) for text in raw_texts], _ANCHORS
    )


def _winnow(text: bytes, min_lines: int, min_words: int) -> list[tuple]:
    """Compute a text's anchors by selecting the leftmost minimum hash in each window."""
    line_numbers, hashes, word_counts = [], [], []
    for line_number, line in enumerate(map(bytes.strip, text.split(b"\n"))):
        if line:
            line_numbers.append(line_number)
            hashes.append(xxhash.xxh3_64_intdigest(line) - (1 << 63))
            word_counts.append(len(line.split(None, min_words)))

    anchors = {}
    for start in range(len(hashes)):
        length = 1
        while (
            length < min_lines and sum(word_counts[start : start + length]) < min_words
        ):
            length += 1
        window = hashes[start : start + length]
        if len(window) < length:
            continue
        anchor_index = start + window.index(min(window))
        context = slice(
            max(anchor_index - min_lines + 1, 0),
            anchor_index + _max_extension_lines(min_lines),
        )
        if anchor_index not in anchors:
            anchors[anchor_index] = (
                hashes[anchor_index],
                hashes[context],
                line_numbers[context],
                [],
                [],
            )
        *_, starts, lengths = anchors[anchor_index]
        starts.append(start - context.start)
        lengths.append(length)
    return list(anchors.values())


def _max_extension_lines(min_lines: int) -> int:
    """Return the maximum lines per extension. Overlapping extensions cover any longer run."""
    return max(min_lines, 2)


def _find_repeated_ranges(anchors: DataFrame, min_lines: int) -> DataFrame:
    """Return the ``key`` and the ``first`` and ``last`` line of each extension seen earlier."""
    recurring = (
        anchors.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    )
    start, length = col("starts"), col("length")
    max_length = least(lit(_max_extension_lines(min_lines)), size("hashes") - start)
    extensions = materialize(
        lookup_join(anchors, recurring, "fingerprint", "left_semi")
        .select("key", "hashes", "numbers", inline(arrays_zip("starts", "lengths")))
        .withColumn("length", explode(sequence("lengths", max_length)))
        .select(
            xxhash64(F.slice("hashes", start + 1, length)).alias("content"),
            "key",
            col("numbers")[start].alias("first"),
            col("numbers")[start + length - 1].alias("last"),
        ),
        "extensions",
    )
    position = struct("key", "first")
    first_occurrences = (
        extensions.groupBy("content")
        .agg(F.min(position).alias("earliest"), count("*").alias("places"))
        .where("places > 1")
    )
    matched = lookup_join(extensions, first_occurrences, "content")
    return matched.where(position > col("earliest")).select("key", "first", "last")


def _merge(ranges: DataFrame) -> DataFrame:
    """Merge overlapping line ranges per ``key`` into sorted ``firsts`` and ``lasts`` arrays."""
    window = Window.partitionBy("key").orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_run = coalesce(col("first") > max_previous_end, lit(True))
    return (
        ranges.withColumn("opens", starts_new_run)
        .withColumn("run", count_if("opens").over(window))
        .groupBy("key", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("key")
        .agg(
            sort_array(collect_list("first")).alias("firsts"),
            sort_array(collect_list("last")).alias("lasts"),
        )
    )
