-- One profile per listener.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
catalogue AS (
    SELECT * FROM tracks WHERE COLUMNS(*) IS NOT NULL
),
genres AS (
    SELECT DISTINCT track_id, track_genre FROM catalogue
),
top_genres AS (
    SELECT user_id, track_genre AS top_genre
    FROM plays JOIN genres USING (track_id)
    GROUP BY user_id, track_genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, track_genre) = 1
),
peak_hours AS (
    SELECT user_id, hour(listen_time)::INTEGER AS peak_hour
    FROM plays
    GROUP BY user_id, peak_hour
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, peak_hour) = 1
)
SELECT
    user_id,
    username,
    count(*) AS plays,
    count(DISTINCT listen_time::DATE) AS active_days,
    count(DISTINCT track_id) / count(*) AS track_diversity_index,
    peak_hour,
    max(listen_time) AS last_play,
    top_genre
FROM plays
JOIN peak_hours USING (user_id)
LEFT JOIN top_genres USING (user_id)
LEFT JOIN users USING (user_id)
GROUP BY ALL
