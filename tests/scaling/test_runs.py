from playtally.flows.attention import repeat_play_runs
from playtally.operators.skew import KeySkewStats
from tests.scaling.plans import executed_plan, guaranteed_shuffle_partitions
from tests.support import time_at, play_log, sorted_rows


def test_sort_partitions_scale_with_play_count(spark, small_tasks):
    for num_users in (50, 150):
        plays = [
            (user, "a", time_at(seconds=n))
            for user in range(num_users)
            for n in range(20)
        ]
        runs = repeat_play_runs(play_log(spark, plays))
        assert (
            guaranteed_shuffle_partitions(executed_plan(runs), "user_id")
            == len(plays) // 100
        )
        assert sorted_rows(runs) == [
            (user, "a", time_at(), time_at(seconds=19), 20) for user in range(num_users)
        ]


def test_key_exceeding_task_size_is_hot_regardless_of_row_fraction(spark, small_tasks):
    skew_stats = KeySkewStats(
        spark.range(50_000).selectExpr("if(id < 250, 0, id) AS key", "id"), ["id"]
    )
    assert list(skew_stats.hot(["key"]).values()) == [3]
    assert skew_stats.rows() == 50_000
