-- Each play with each catalogue row of its track.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
catalogue AS (
    SELECT * FROM tracks WHERE COLUMNS(*) IS NOT NULL
),
scored AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(popularity, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(popularity AS DOUBLE))
            THEN try_cast(popularity AS DOUBLE)
        END AS percent,
        duration_ms * percent / 100 AS score
    FROM catalogue
),
joined AS (
    SELECT *, count(*) OVER (PARTITION BY track_id) AS play_count
    FROM plays LEFT JOIN scored USING (track_id)
)
SELECT
    seq, user_id, track_id, listen_time, hour(listen_time)::INTEGER AS hour, track_genre, artists,
    duration_ms, percent AS popularity, score AS engagement_score, play_count
FROM joined
