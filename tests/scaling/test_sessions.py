import re

from playtally.audience.sessions import listening_sessions
from tests.scaling.plans import executed_plan
from tests.support import time_at, sorted_rows


def test_sessions_are_not_reshuffled_when_catalogue_is_not_broadcast(
    log, tracks, no_broadcast
):
    sessions = listening_sessions(log, tracks)
    assert not re.search(r"Exchange .*session_number", executed_plan(sessions))
    assert sorted_rows(sessions) == [
        (
            user,
            1,
            time_at(),
            time_at(minutes=3),
            4,
            4,
            "rock" if 49 <= user % 100 <= 97 else "folk",
        )
        for user in range(500)
    ]
