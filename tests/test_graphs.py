"""Tests comparing the graph operators with reference solutions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from playtally.catalogue.collaborations import artist_collaboration_groups
from playtally.flows.jobs import track_flow_rank
from playtally.operators import graphs
from tests.support import make_catalogue, query_rows, sorted_rows, make_table


def reference_pagerank(nodes: list, edges: list[tuple]) -> dict:
    """Return each node's outgoing weight and PageRank by solving the linear system directly."""
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    out_weights = weights.sum(axis=1)
    transition_matrix = weights / np.maximum(out_weights, 1)[:, None]
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, np.ones(len(nodes))
    )
    return {
        node: (out_weights[index], ranks[index] / ranks.sum())
        for node, index in node_index.items()
    }


def assert_matches_pagerank(result, expected: dict) -> None:
    rows = sorted_rows(result)
    assert [row[0] for row in rows] == sorted(expected)
    for node, out_weight, probability in rows:
        assert out_weight == expected[node][0]
        assert probability == pytest.approx(expected[node][1], rel=1e-3)
    assert sum(row[2] for row in rows) == pytest.approx(1 if rows else 0)


def test_flow_rank_matches_reference_pagerank(spark, data_dir):
    nodes = [
        track
        for (track,) in query_rows("SELECT DISTINCT track_id FROM plays", data_dir)
    ]
    edges = query_rows(
        """SELECT track_id, lead(track_id) OVER history AS target, 1
        FROM (SELECT user_id, track_id, listen_time, min(seq) AS seq FROM plays GROUP BY ALL)
        WINDOW history AS (PARTITION BY user_id ORDER BY listen_time, seq)
        QUALIFY target <> track_id
            AND lead(listen_time) OVER history <= listen_time + INTERVAL 30 MINUTE""",
        data_dir,
    )
    assert_matches_pagerank(
        track_flow_rank(spark, data_dir), reference_pagerank(nodes, edges)
    )


def test_pagerank_handles_hub_rank_sink_and_dangling_nodes(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(graphs, "_EDGES_PER_SALT", 10)
    nodes = list(range(60))
    edges = [(0, spoke, spoke) for spoke in range(1, 50)] + [
        (1, 2, 1),
        (2, 1, 1),
        (3, 0, 2),
    ]
    result = graphs.stationary_distribution(
        make_table(spark, "node int", [(node,) for node in nodes]),
        make_table(spark, "source int, target int, weight bigint", edges),
    )
    assert_matches_pagerank(result, reference_pagerank(nodes, edges))


def test_long_randomly_ordered_chain_is_one_connected_component(spark):
    chain = random.Random(3).sample(range(500), 500)
    edges = [*zip(chain, chain[1:]), (900, 901), (901, 900), (950, 950)]
    roots = graphs.connected_components(make_table(spark, "a int, b int", edges))
    assert sorted_rows(roots) == [*((node, 0) for node in range(1, 500)), (901, 900)]


def test_large_artist_list_avoids_pairwise_explosion(spark):
    shared_artists = ";".join(f"singer {n:05}" for n in range(20_000))
    credits = [
        f"{shared_artists};tenor",
        f"{shared_artists};violin",
        "singer 00007; Zed",
        "Solo",
    ]
    credits.append("singer 00007;singer 00008")
    tracks = make_catalogue(
        spark, [("1", "gospel", credit, 1000, "1") for credit in credits]
    )
    groups = {
        artist: rest
        for artist, *rest in sorted_rows(artist_collaboration_groups(tracks))
    }
    assert groups["singer 00007"] == ["Zed", 20_003, 20_002]
    assert groups["singer 00008"] == ["Zed", 20_003, 20_001]
    assert groups["tenor"] == ["Zed", 20_003, 20_000]
    assert groups["Zed"] == ["Zed", 20_003, 1]
    assert groups["Solo"] == ["Solo", 1, 0]


def test_counts_collaborators_in_large_overlapping_artist_lists_with_duets(spark):
    singers = [f"singer {n:05}" for n in range(30_000)]
    credits = [";".join(singers[:20_000]), ";".join(singers[10_000:])]
    credits += [f"{singer};guest of {singer}" for singer in singers]
    credits += ["singer 00000;singer 00001;singer 29999"]
    tracks = make_catalogue(
        spark, [("1", "choral", credit, 1000, "1") for credit in credits]
    )
    collaborator_counts = {
        row[0]: row[3] for row in sorted_rows(artist_collaboration_groups(tracks))
    }
    names = ("singer 00000", "singer 00002", "singer 15000", "guest of singer 15000")
    assert [collaborator_counts[name] for name in names] == [20_001, 20_000, 30_000, 1]
