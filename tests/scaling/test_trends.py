from playtally.streaming.trending import trend_ranking
from tests.scaling.plans import executed_plan, guaranteed_shuffle_partitions
from tests.support import time_at, sorted_rows, make_table


def test_aggregates_windows_in_bounded_partitions_after_one_shuffle(spark, small_tasks):
    partial_counts = [(time_at(), str(track), track) for track in range(1, 501)] * 2
    counts = make_table(
        spark, "slot timestamp_ntz, track_id string, plays bigint", partial_counts
    )
    ranking = trend_ranking(counts, 1).select(
        "window_start", "track_id", "plays", "gain"
    )
    assert guaranteed_shuffle_partitions(executed_plan(ranking), "track_id") == 30
    assert executed_plan(ranking).count("Exchange") == 2
    assert sorted_rows(ranking) == [
        (time_at(hours=hour), "500", 1000, 1000) for hour in (-18, -12, -6, 0)
    ]
