from playtally.flows.transitions import next_track_suggestions
from tests.scaling.plans import executed_plan, guaranteed_shuffle_partitions
from tests.support import sorted_rows


def test_counts_transitions_in_bounded_partitions(log, small_tasks):
    suggestions = next_track_suggestions(log)
    plan = executed_plan(suggestions)
    pair_keys = ("track_id", "next_track_id")
    assert (
        guaranteed_shuffle_partitions(plan, *pair_keys, "bucket")
        == guaranteed_shuffle_partitions(plan, *pair_keys)
        == 20
    )
    expected = [(str(n), 1, str((n + 1) % 100), 15, 15) for n in range(100)]
    assert sorted_rows(suggestions) == sorted(expected)
