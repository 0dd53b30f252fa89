"""Find the word shingles that documents share, in a single pass without shuffling the text.

Shingles that occur in exactly the same documents are interchangeable for any set similarity, so
they are merged into one weighted *bundle*. A shared passage or duplicated text is then a single
item, and a shingle unique to one document only counts towards that document's set size.

Each batch is pre-aggregated to one entry per shingle, which references the *group* of documents in
the batch that contain it. Even a shingle in a third of the corpus shuffles just one entry per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, first, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.llm.batches import slice_batches
from playtally.operators.skew import shuffle_partitions
from playtally.scratch import materialize

_TEXT_BYTES_PER_SHARD = 5 << 20
_GROUP_BITS_PER_TASK = 40


def shared_shingles(texts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Compute shingle set sizes and shared bundles from each document's ``key`` and ``text``.

    Returns two DataFrames. The first has the ``key`` and set ``size`` of every input row. The
    second adds each ``bundle`` of the row, with its shingle count (``weight``) and document
    frequency (``holders``).
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        shuffle_partitions(texts.sparkSession), text_bytes // _TEXT_BYTES_PER_SHARD
    )
    key_type = texts.schema["key"].dataType.simpleString()
    document_ddl = f"key {key_type}, size long, memberships array<long>"
    shuffle_schema = StructType.fromDDL(
        f"shard int, {document_ddl}, "
        "first_group long, shingles array<long>, groups array<int>, counts array<int>"
    )
    bundle_schema = StructType.fromDDL(
        f"{document_ddl}, bundle long, holders long, weight long, groups array<long>"
    )

    # Sort so that groups and their ids are deterministic across task retries.
    shard_results = materialize(
        texts.sortWithinPartitions("key")
        .mapInArrow(
            partial(_shard_shingles, width, n_shards, to_arrow_schema(shuffle_schema)),
            shuffle_schema,
        )
        .repartitionById(n_shards, "shard")
        .mapInArrow(
            partial(_build_bundles, to_arrow_schema(bundle_schema)), bundle_schema
        ),
        "shingles",
    )
    documents = shard_results.where(col("size").isNotNull())
    bundles = (
        shard_results.where(col("size").isNull())
        .groupBy("bundle", "holders")
        .agg(F.sum("weight").alias("weight"), first("groups").alias("groups"))
        .select(explode("groups").alias("group"), "bundle", "holders", "weight")
    )
    members = documents.select("key", "size", explode("memberships").alias("group"))
    return documents.select("key", "size"), members.join(bundles, "group").drop("group")


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes and row indices of each text's distinct shingles, sorted by hash."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.flatten(), "")
    rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    words = tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded = np.concatenate(
        [hashes[words.indices.to_numpy()], np.zeros(width, np.uint64)]
    )

    words_left = np.cumsum(np.bincount(rows))[rows] - np.arange(len(rows))
    shingles = np.zeros(len(rows), np.uint64)
    for offset in range(width):
        shingles = _splitmix64(
            shingles + padded[offset : offset + len(rows)] * (words_left > offset)
        )
    is_valid = (words_left >= width) | _run_start_mask(rows)
    shingles = shingles[is_valid]
    rows = rows[is_valid]

    order = np.argsort(shingles, kind="stable")
    shingles, rows = shingles[order], rows[order]
    is_first = _run_start_mask(shingles) | _run_start_mask(rows)
    return shingles[is_first], rows[is_first]


def _shard_shingles(
    width: int, n_shards: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each batch, emit a row per document with its groups and one per shard with its shingles."""
    group_offset = TaskContext.get().partitionId() << _GROUP_BITS_PER_TASK
    for batch in slice_batches(batches, "text"):
        shingles, rows = _distinct_shingles(batch.column("text"), width)
        starts, counts = _find_runs(shingles)
        groups, member_rows, member_groups = _group_shingles(
            rows, starts, counts, len(batch)
        )

        (memberships,) = _collect_lists_by_key(
            member_rows, member_groups + group_offset
        )
        yield _padded_batch(
            schema,
            shard=_splitmix64(np.arange(len(batch)) + group_offset)
            % np.uint64(n_shards),
            key=batch.column("key"),
            size=np.bincount(rows, minlength=len(batch)),
            memberships=memberships,
        )

        # Sort by group so that the group ids and counts compress well.
        order = np.argsort(groups)
        unique_shingles = shingles[starts][order].view(np.int64)
        shard_ids = unique_shingles % n_shards
        shard_lists = _collect_lists_by_key(
            shard_ids, unique_shingles, groups[order], counts[order]
        )
        yield _padded_batch(
            schema,
            shard=np.unique(shard_ids),
            first_group=np.full(len(shard_lists[0]), group_offset),
            **dict(zip(("shingles", "groups", "counts"), shard_lists)),
        )
        group_offset += int(member_groups.max()) + 1


def _group_shingles(
    rows: np.ndarray, starts: np.ndarray, counts: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's group id, and the memberships as parallel row and group arrays.

    The singleton group of row r has id r. Multi-row groups are numbered from ``n_rows``.
    """
    groups = rows[starts]
    shared = np.flatnonzero(counts > 1)
    signatures = np.add.reduceat(_splitmix64(rows + 1), starts)[shared]
    _, first_indices, group_indices = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    groups[shared] = n_rows + group_indices

    is_representative = np.zeros(len(starts), bool)
    is_representative[shared[first_indices]] = True
    singletons = np.arange(n_rows)
    member_rows = np.concatenate(
        [singletons, rows[np.repeat(is_representative, counts)]]
    )
    member_groups = np.concatenate(
        [singletons, np.repeat(groups[is_representative], counts[is_representative])]
    )
    return groups, member_rows, member_groups


def _build_bundles(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a shard's document rows, and a row per bundle with its groups and partial weight."""
    if not (shard_batches := list(batches)):
        return
    shard = pa.Table.from_batches(shard_batches)
    shingles, groups, counts = (
        pc.list_flatten(shard[name]).to_numpy()
        for name in ("shingles", "groups", "counts")
    )
    lengths = pc.list_value_length(shard["shingles"]).fill_null(0).to_numpy()
    groups = groups + np.repeat(shard["first_group"].fill_null(0).to_numpy(), lengths)

    order = np.argsort(shingles)
    groups = groups[order]
    starts, run_lengths = _find_runs(shingles[order])
    doc_frequencies = np.add.reduceat(counts[order], starts, dtype=np.int64)
    bundles = np.add.reduceat(_splitmix64(groups + 1), starts).view(np.int64)
    shared = np.flatnonzero(doc_frequencies > 1)
    unique_bundles, first_indices, weights = np.unique(
        bundles[shared], return_index=True, return_counts=True
    )
    representatives = shared[first_indices]
    offsets = pa.array(np.append(starts, len(groups)), pa.int32())
    bundle_rows = pa.table(
        {
            "bundle": unique_bundles,
            "holders": doc_frequencies[representatives],
            "weight": weights,
            "groups": pa.ListArray.from_arrays(offsets, groups).take(representatives),
        }
    )
    documents = shard.select(["key", "size", "memberships"]).filter(
        shard["size"].is_valid()
    )
    combined = pa.concat_tables([documents, bundle_rows], promote_options="default")
    yield from combined.select(schema.names).cast(schema).to_batches()


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(_run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def _collect_lists_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[pa.ListArray]:
    """Collect each column into one list per distinct key, sorted by key."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    offsets = pa.array(np.append(_find_runs(keys[order])[0], len(keys)), pa.int32())
    return [pa.ListArray.from_arrays(offsets, column[order]) for column in columns]


def _padded_batch(
    schema: pa.Schema, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a record batch with ``schema``, filling missing columns with nulls."""
    nulls = pa.nulls(len(columns["shard"]))
    arrays = [
        pa.array(columns.get(field.name, nulls)).cast(field.type) for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
