-- The five commonest successors of each track.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
distinct_plays AS (
    SELECT user_id, track_id, listen_time, min(seq) AS seq FROM plays GROUP BY ALL
),
neighbours AS (
    SELECT *,
        lead(track_id) OVER history AS next_track_id,
        epoch_us(lead(listen_time) OVER history) - epoch_us(listen_time) AS gap_us
    FROM distinct_plays
    WINDOW history AS (PARTITION BY user_id ORDER BY listen_time, seq)
    QUALIFY gap_us <= 1800 * 1000000
),
counted AS (
    SELECT track_id, next_track_id, count(DISTINCT user_id) AS listeners, count(*) AS transitions
    FROM neighbours
    WHERE track_id <> next_track_id
    GROUP BY ALL
)
SELECT
    track_id,
    (row_number() OVER (
        PARTITION BY track_id ORDER BY listeners DESC, transitions DESC, next_track_id
    ))::INTEGER AS next_rank,
    next_track_id,
    listeners,
    transitions
FROM counted
QUALIFY next_rank <= 5
