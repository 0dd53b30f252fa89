from playtally.models.recommendations import recommend
from tests.scaling.plans import executed_plan, guaranteed_shuffle_partitions
from tests.support import sorted_rows


def test_scores_candidates_in_bounded_partitions(log, small_tasks):
    recommendations = recommend(log, k=1).select("user_id", "track_id")
    # 13 rows per listener: four played tracks, four related candidates and five chart entries.
    assert (
        guaranteed_shuffle_partitions(
            executed_plan(recommendations), "user_id", "piece"
        )
        == 500 * 13 // 100
    )
    assert sorted_rows(recommendations) == [
        (user, str((user + 4) % 100)) for user in range(500)
    ]
