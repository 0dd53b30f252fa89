import pytest

from playtally import schemas
from playtally.plans.gated import TableRules, standard_policy
from playtally.quality import jobs
from tests.support import time_at, make_catalogue, play_log, sorted_rows, make_table


@pytest.fixture
def refresh(spark, tmp_path, monkeypatch):
    """Return a function that runs the gated refresh on given plays and tracks, with one user."""

    def run_refresh(streams, tracks, policies):
        users = make_table(spark, schemas.USER_SCHEMA, [(1, "one", time_at())])
        tables = {"users": users, "tracks": tracks, "streams": streams}
        monkeypatch.setattr(
            jobs, "read_table", lambda spark, data_dir, name: tables[name]
        )
        return jobs.gated_kpi_refresh(spark, "tables", str(tmp_path), policies)

    return run_refresh


@pytest.mark.parametrize(
    "track_key, genres, passes", [("track_id", 2, 4), ("artists", 0, 1)]
)
def test_second_policy_does_not_rescan_plays(
    spark, refresh, log, tracks, track_key, genres, passes
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    base_policy = standard_policy([track_key])
    policies = {
        "usual": base_policy,
        "strict": {**base_policy, "streams": TableRules(schemas.PLAY_KEY, 0, 0)},
    }
    result = refresh(log.mapInArrow(count_rows, log.schema), tracks, policies)
    assert sorted_rows(result.select("genre_rows")) == [(genres,)] * 6
    assert rows_read.value == passes * log.count()


def test_each_policy_applies_own_completeness_and_duplicate_rules(
    spark, refresh, tmp_path
):
    # Synthetic rows with missing values and duplicates.
    plays = [(1, "1", time_at())] * 2 + [
        (1, "1", time_at(hours=1)),
        (None, "1", time_at()),
        (1, "", time_at()),
    ]
    tracks = make_catalogue(
        spark, [("1", genre, "Ann", 1000, "50") for genre in ("pop", "rock", None)]
    )
    track_genre_rules = TableRules(["track_id", "track_genre"], 0.5)
    policies = {
        "lenient": {
            "streams": TableRules(schemas.PLAY_KEY, 0.4, 0.2),
            "tracks": track_genre_rules,
        },
        "strict": {
            "streams": TableRules(schemas.PLAY_KEY),
            "tracks": TableRules(["track_id"]),
        },
    }
    assert sorted_rows(refresh(play_log(spark, plays), tracks, policies)) == [
        ("lenient", "streams", 5, 2, 1, True, True, 2, 2, 36),
        ("lenient", "tracks", 3, 1, 0, True, True, 2, 2, 36),
        ("strict", "streams", 5, 2, 1, False, False, 0, 0, 0),
        ("strict", "tracks", 3, 1, 1, False, False, 0, 0, 0),
    ]
    assert [path.name for path in (tmp_path / "strict").iterdir()] == ["verdicts"]


def test_empty_log_fails_quality_gate_for_every_policy(refresh, log, tracks):
    result = refresh(
        log.limit(0), tracks, {"a": standard_policy(), "b": standard_policy()}
    )
    assert sorted_rows(result.filter("table_name = 'streams'")) == [
        (policy, "streams", 0, 0, 0, False, False, 0, 0, 0) for policy in "ab"
    ]
