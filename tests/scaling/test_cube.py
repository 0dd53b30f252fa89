from playtally.charts.genres import genre_hour_cube
from tests.scaling.plans import executed_plan, guaranteed_shuffle_partitions
from tests.support import sorted_rows


def test_joins_and_aggregates_plays_in_bounded_partitions(
    log, tracks, small_tasks, no_broadcast
):
    cube = genre_hour_cube(log, tracks)
    assert (
        guaranteed_shuffle_partitions(executed_plan(cube), "track_id")
        == guaranteed_shuffle_partitions(executed_plan(cube), "user_id")
        == 20
    )
    totals = {"folk": (1000, 265), "rock": (1000, 265), None: (2000, 500)}
    cells = [
        (genre, day, hour)
        for genre in totals
        for day in (1, None)
        for hour in (0, None)
    ]
    assert sorted_rows(cube) == [(*cell, *totals[cell[0]]) for cell in cells]
