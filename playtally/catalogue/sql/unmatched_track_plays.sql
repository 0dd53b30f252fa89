-- Played tracks without a complete catalogue row, and why.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
catalogue AS (
    SELECT * FROM tracks WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    track_id,
    CASE
        WHEN track_id IN (SELECT track_id FROM tracks) THEN 'incomplete'
        WHEN track_id IN (SELECT track_id FROM track_snapshots) THEN 'withdrawn'
        WHEN track_id IN (SELECT track_id::VARCHAR FROM legacy_tracks) THEN 'legacy_only'
        ELSE 'unknown'
    END AS reason,
    count(*) AS plays,
    count(DISTINCT user_id) AS listeners,
    min(listen_time) AS first_play,
    max(listen_time) AS last_play
FROM plays ANTI JOIN catalogue USING (track_id)
GROUP BY track_id
