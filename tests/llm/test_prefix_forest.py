import math

import numpy as np
import pytest

from playtally.llm import jobs
from playtally.llm.prefix_forest import ForestSettings, nearest_neighbours
from tests.llm.corpus import sample_rows, with_clashing_columns
from tests.support import sample_dir, make_table

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbours, vectors, query_ids):
    """Return recall@5 against brute-force search, asserting that scores and ranks are exact."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        top_k = sorted(
            (row for row in neighbours if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        ids = [row.vec_id for row in top_k]
        scores = [row.score for row in top_k]
        assert [row.rank for row in top_k] == [1, 2, 3, 4, 5]
        assert (
            scores
            == sorted(scores, reverse=True)
            == pytest.approx(similarities[ids], abs=1e-12)
        )
        hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    return hits / (5 * len(query_ids))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_data(spark, scale):
    rows = sorted(sample_rows("embeddings", scale), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    neighbours = jobs.similar_embeddings(spark, sample_dir(scale)).collect()
    assert recall(neighbours, vectors, range(0, len(rows), 50)) >= 0.9


def test_recall_across_multiple_shards_and_blocks(spark):
    vectors = np.random.default_rng(1).standard_normal((6_000, 48))
    embeddings = make_table(spark, EMBEDDING_SCHEMA, list(enumerate(vectors.tolist())))
    settings = ForestSettings(shard_rows=2_500, block_queries=70)
    neighbours = nearest_neighbours(
        embeddings.filter("vec_id % 50 = 0"), embeddings, settings=settings
    ).collect()
    assert recall(neighbours, vectors, range(0, 6_000, 50)) >= 0.9


def test_breaks_ties_by_smallest_id(spark):
    embeddings = make_table(
        spark, EMBEDDING_SCHEMA, [(i, [0.1, 0.7, 0.3]) for i in range(300)]
    )
    neighbours = nearest_neighbours(
        embeddings.filter("vec_id = 2"),
        embeddings,
        settings=ForestSettings(shard_rows=100),
    )
    assert [row.vec_id for row in neighbours.orderBy("rank").collect()] == [
        0,
        1,
        3,
        4,
        5,
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (3, [3.0, 4.0]),
        (3, [4.0, 3.0]),
    ]
    embeddings = make_table(
        spark,
        EMBEDDING_SCHEMA,
        [*valid_rows, *valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
    )
    embeddings = with_clashing_columns(embeddings)
    neighbours = nearest_neighbours(
        embeddings.filter("vec_id = 0 OR vec_id >= 10"), embeddings
    )
    assert sorted(neighbours.collect()) == [
        (0, 1, 3, 0.8),
        (0, 2, 2, 0.0),
        (0, 3, 1, -1.0),
    ]
    assert nearest_neighbours(embeddings.limit(0), embeddings).count() == 0
    assert nearest_neighbours(embeddings, embeddings.limit(0)).count() == 0
