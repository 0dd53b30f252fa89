"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

Each tree labels a vector with a long string of random-hyperplane bits, and is stored as the sorted
array of those labels. A query descends to its longest prefix matches, then ascends all trees
synchronously until it has enough candidates, which are ranked by exact cosine similarity. See Bawa,
Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005).

Rows are hash-partitioned into shards of bounded size, each with its own forest, so many identical
vectors do not cause skew. Queries are split into blocks of bounded size and sent to every shard.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from playtally.functions.names import quoted_col

_LABEL_BITS = 48
_VECTORS_PER_PRODUCT = 256


class ForestSettings(NamedTuple):
    """Index and search parameters. Increasing ``trees`` or ``effort`` improves recall.

    In a shard of n rows a query retrieves at least ``effort`` × n^0.7 candidates. The defaults
    reach a recall above 0.9 even on vectors with no cluster structure, the worst case for LSH.
    """

    trees: int = 256
    effort: float = 3.2
    shard_rows: int = 16_384
    block_queries: int = 8_192
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 5,
    settings: ForestSettings = ForestSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours in ``rows`` for each query.

    Returns ``query_id``, ``rank``, the neighbour's id and ``score``. The score is the cosine
    similarity in double precision, with ties broken by the smaller id. Rows with the query's own id
    or a different vector dimension are excluded; if fewer than ``k`` remain, all are returned.
    Queries or rows that share an id are deduplicated, keeping the highest score.

    Null ids are skipped, as are vectors that are null, empty or zero, or that contain a null or
    non-finite value. Other columns are ignored. If either input is empty, the result is empty.
    """
    queries, rows = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (queries, rows)
    )
    n_shards = max(1, math.ceil(rows.count() / settings.shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / settings.block_queries))

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        return (
            df.withColumn(
                partition_col, pmod(F.hash("id", "vector"), lit(n_partitions))
            )
            .withColumn(replica_col, explode(sequence(lit(0), lit(n_replicas - 1))))
            .groupBy("shard", "block", "length")
        )

    id_type = rows.schema["id"].dataType.simpleString()
    candidates = (
        partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(partition_and_replicate(rows, "shard", n_shards, "block", n_blocks))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, settings),
            f"query_id {id_type}, id {id_type}, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return (
        candidates.repartition("query_id")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select("query_id", "rank", col("id").alias(id_col), "score")
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        quoted_col(id_col).alias("id"), quoted_col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = isnotnull("id") & is_finite & exists("vector", lambda x: x != 0)
    return vectors.filter(is_valid).withColumn("length", size("vector"))


class _PrefixForest:
    """An LSH forest stored as one sorted array, with each label prefixed by its tree number."""

    def __init__(self, vectors: np.ndarray, n_trees: int, seed: int) -> None:
        shape = (vectors.shape[1], n_trees * _LABEL_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        self._roots = np.arange(1, n_trees + 1) << _LABEL_BITS
        self._size = len(vectors)
        labels = self.labels(vectors).T
        # Sentinel labels at both ends give every range a neighbour on each side.
        self._rows = np.pad(np.argsort(labels).astype(np.int32).ravel(), 1)
        self._labels = np.pad(
            np.sort(labels).ravel(), 1, constant_values=(0, np.iinfo(np.int64).max)
        )

    def labels(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the hash label of each vector in each tree."""
        packed = np.zeros((len(vectors), len(self._roots), 8), np.uint8)
        for start in range(0, len(vectors), _VECTORS_PER_PRODUCT):
            chunk = slice(start, start + _VECTORS_PER_PRODUCT)
            signs = vectors[chunk].astype(np.float32) @ self._planes > 0
            bits = signs.reshape(len(signs), -1, _LABEL_BITS)
            packed[chunk, :, -_LABEL_BITS // 8 :] = np.packbits(bits, axis=2)
        return packed.view(">i8")[:, :, 0] + self._roots

    def candidates(self, labels: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return the indices of the rows that share the longest prefixes with ``labels``.

        The result has at least ``min_candidates`` rows, or all rows if the index has fewer.
        """
        is_candidate = np.zeros(self._size, bool)
        min_candidates = min(min_candidates, self._size)
        starts = ends = np.searchsorted(self._labels, labels)
        while np.count_nonzero(is_candidate) < min_candidates:
            # Shorten the prefix just enough for some tree to match another row.
            adjacent_labels = self._labels[np.stack([starts - 1, ends])]
            ignored_bits = int((adjacent_labels ^ labels).min()).bit_length()
            prefixes = labels >> ignored_bits
            starts = np.searchsorted(self._labels, prefixes << ignored_bits)
            ends = np.searchsorted(self._labels, (prefixes + 1) << ignored_bits)
            counts = ends - starts
            if counts.sum() >= min_candidates:
                positions = np.arange(counts.sum()) + np.repeat(
                    ends - np.cumsum(counts), counts
                )
                is_candidate[self._rows[positions]] = True
        return np.flatnonzero(is_candidate)


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, settings: ForestSettings
) -> pa.Table:
    """Return the top ``k`` distinct ids in ``shard``, with scores, for each query in ``block``."""
    query_indices = []
    neighbour_indices = []
    scores = []
    if len(block) and len(shard):
        shard = shard.sort_by("id")
        ids = pc.index_in(shard["id"], shard["id"]).to_numpy()
        query_ids = pc.index_in(block["id"], shard["id"]).fill_null(-1).to_numpy()
        (vectors, norms), (query_vectors, query_norms) = _to_matrix_and_norms(
            shard
        ), _to_matrix_and_norms(block)
        forest = _PrefixForest(vectors, settings.trees, settings.seed)
        n_duplicate_ids = len(ids) - len(np.unique(ids))
        min_candidates = max(
            math.ceil(settings.effort * len(ids) ** 0.7), k + 1 + n_duplicate_ids
        )
        for query_index, labels in enumerate(forest.labels(query_vectors)):
            candidates = forest.candidates(labels, min_candidates)
            candidates = candidates[ids[candidates] != query_ids[query_index]]
            # Unlike matmul, this sums every row in the same order, so equal vectors tie exactly.
            dot_products = (vectors[candidates] * query_vectors[query_index]).sum(
                axis=1
            )
            cosines = dot_products / (norms[candidates] * query_norms[query_index])
            order = np.argsort(-cosines, kind="stable")[: k + n_duplicate_ids]
            top_k = order[
                np.sort(np.unique(ids[candidates[order]], return_index=True)[1])[:k]
            ]
            query_indices += [query_index] * len(top_k)
            neighbour_indices += candidates[top_k].tolist()
            scores += cosines[top_k].tolist()
    return pa.table(
        {
            "query_id": block["id"].take(pa.array(query_indices, pa.int64())),
            "id": shard["id"].take(pa.array(neighbour_indices, pa.int64())),
            "score": pa.array(scores, pa.float64()),
        }
    )


def _to_matrix_and_norms(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled vectors as a matrix, and their L2 norms.

    Scaling each vector by a power of two is exact and prevents overflow.
    """
    vectors = (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))
