-- Runs of at least 20 plays of one track, each within a minute of the one before.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
distinct_plays AS (
    SELECT user_id, track_id, listen_time, min(seq) AS seq FROM plays GROUP BY ALL
),
marked AS (
    SELECT *,
        (
            lag(track_id) OVER history = track_id
            AND lag(listen_time) OVER history >= listen_time - INTERVAL 60 SECOND
        ) IS NOT TRUE AS starts
    FROM distinct_plays
    WINDOW history AS (PARTITION BY user_id ORDER BY listen_time, seq)
),
runs AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY listen_time, seq) AS run
    FROM marked
)
SELECT
    user_id, track_id, min(listen_time) AS run_start, max(listen_time) AS run_end, count(*) AS plays
FROM runs
GROUP BY user_id, track_id, run
HAVING count(*) >= 20
