"""Tests for physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from playtally.audience.sessions import listening_sessions
from playtally.charts.tracks import top_tracks_per_genre
from playtally.kpis.enriched import enrich_plays
from playtally.kpis.genre import genre_kpis
from playtally.kpis.hourly import hourly_kpis
from playtally.models.recommendations import track_recommendations
from playtally.playlog.deliveries import delivered_before
from playtally.sources.tables import read_plays_and_catalogue
from tests.support import MONDAY, sample_dir


@pytest.fixture
def inputs(spark, no_broadcast, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    return read_plays_and_catalogue(spark, sample_dir("sf0.001"))


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def nodes_above_log_scans(plan: str) -> list[list[str]]:
    """Return the operators between each play log scan and its first shuffle."""
    lines = plan.splitlines()
    node_names = [re.search(r"\w+", line)[0] for line in lines]
    paths = [
        node_names[:i][::-1]
        for i, line in enumerate(lines)
        if "streams.parquet" in line
    ]
    return [nodes[: nodes.index("Exchange")] for nodes in paths]


@pytest.mark.parametrize("kpis, scans", [(genre_kpis, 1), (hourly_kpis, 2)])
def test_plays_are_aggregated_before_any_shuffle_or_join(inputs, kpis, scans):
    plan = executed_plan(kpis(*inputs))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|Broadcast", plan)
    paths = nodes_above_log_scans(plan)
    assert len(paths) == scans
    for nodes in paths:
        assert nodes[-1] == "HashAggregate" and set(nodes[:-1]) <= {"Filter", "Project"}


def test_scan_uses_column_pruning_and_predicate_pushdown(inputs):
    plays, tracks = inputs
    assert "delivered_at" not in executed_plan(hourly_kpis(plays, tracks))
    plan = executed_plan(plays.filter(delivered_before(MONDAY.date())))
    assert "IsNotNull(track_id)" in plan and "LessThan(delivered_at" in plan


def test_large_catalogue_uses_salted_join(inputs):
    assert re.search(
        r"SortMergeJoin \[track_id#\d+, _salt#", executed_plan(enrich_plays(*inputs))
    )


def test_top_tracks_applies_window_group_limit_before_shuffle(inputs):
    assert re.search(
        "WindowGroupLimit .* 10, Partial", executed_plan(top_tracks_per_genre(*inputs))
    )


@pytest.mark.parametrize(
    "query, most_passes",
    [(enrich_plays, 2), (listening_sessions, 3), (track_recommendations, 2)],
)
def test_hot_key_detection_avoids_extra_play_log_scans(
    spark, inputs, query, most_passes
):
    plays, tracks = inputs
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    result = query(plays.mapInArrow(count_rows, plays.schema), tracks)
    result.collect()
    assert plays.count() <= rows_read.value <= most_passes * plays.count()
    assert "_salt" in executed_plan(result)
