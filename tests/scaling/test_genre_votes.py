from playtally.models.genres import predict_missing_genres
from tests.scaling.plans import guaranteed_shuffle_partitions
from tests.support import sorted_rows


def test_counts_votes_in_bounded_partitions(
    log, tracks, small_tasks, no_broadcast, written_plans
):
    expected = [(str(n), 1, "folk" if n < 50 else "rock", True) for n in range(100)]
    assert sorted_rows(predict_missing_genres(tracks, log)) == sorted(expected)
    plans = "".join(written_plans.values())
    assert (
        guaranteed_shuffle_partitions(plans, "voter") == 20
        and guaranteed_shuffle_partitions(plans, "track_id") == 63
    )
