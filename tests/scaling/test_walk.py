import pytest

from playtally.operators.graphs import stationary_distribution
from tests.support import sorted_rows


def test_ranks_are_never_broadcast(spark, written_plans):
    nodes = spark.range(10).toDF("node")
    ring_edges = nodes.selectExpr(
        "node AS source", "(node + 1) % 10 AS target", "1L AS weight"
    )
    ranks = sorted_rows(stationary_distribution(nodes, ring_edges))
    assert ranks == [(node, 1, pytest.approx(0.1)) for node in range(10)]
    iteration_plans = [
        plan for path, plan in written_plans.items() if "/ranks-" in path
    ]
    assert iteration_plans and not any("Broadcast" in plan for plan in iteration_plans)
