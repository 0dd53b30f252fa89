-- Each listener's sessions, from their single plays in time order.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
catalogue AS (
    SELECT * FROM tracks WHERE COLUMNS(*) IS NOT NULL
),
genres AS (
    SELECT DISTINCT track_id, track_genre FROM catalogue
),
pauses AS (
    SELECT *,
        (lag(listen_time) OVER history >= listen_time - INTERVAL 30 MINUTE) IS NOT TRUE AS starts
    FROM plays
    WINDOW history AS (PARTITION BY user_id ORDER BY listen_time, seq)
),
numbered AS (
    SELECT *, (sum(starts::INTEGER) OVER history)::BIGINT AS session_number
    FROM pauses
    WINDOW history AS (PARTITION BY user_id ORDER BY listen_time, seq)
),
top_genres AS (
    SELECT user_id, session_number, track_genre AS top_genre
    FROM numbered JOIN genres USING (track_id)
    GROUP BY user_id, session_number, track_genre
    QUALIFY row_number() OVER (
        PARTITION BY user_id, session_number ORDER BY count(*) DESC, track_genre
    ) = 1
)
SELECT
    user_id,
    session_number,
    min(listen_time) AS first_play,
    max(listen_time) AS last_play,
    count(*) AS plays,
    count(DISTINCT track_id) AS distinct_tracks,
    top_genre
FROM numbered LEFT JOIN top_genres USING (user_id, session_number)
GROUP BY ALL
