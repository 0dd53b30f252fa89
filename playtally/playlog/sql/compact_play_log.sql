-- The first delivery of each play, with its number of copies.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    user_id, track_id, listen_time, seq, delivered_at,
    count(*) OVER same_play AS copies,
    listen_time::DATE AS listen_date
FROM plays
WINDOW same_play AS (PARTITION BY user_id, track_id, listen_time)
QUALIFY seq = min(seq) OVER same_play
