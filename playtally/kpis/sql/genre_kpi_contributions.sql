-- What each played track adds to the KPIs of each of its genres.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
scored AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(popularity, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(popularity AS DOUBLE))
            THEN duration_ms * try_cast(popularity AS DOUBLE) / 100
        END AS score
    FROM tracks
    WHERE COLUMNS(*) IS NOT NULL
),
joined AS (
    SELECT *, count(*) OVER (PARTITION BY track_id) AS play_count
    FROM plays JOIN scored USING (track_id)
)
SELECT
    track_genre,
    track_id,
    count(DISTINCT seq) AS plays,
    max(score) AS engagement_score,
    sum(play_count)::BIGINT AS listen_count,
    listen_count / sum(listen_count) OVER (PARTITION BY track_genre) AS listen_count_share,
    coalesce(sum(score), 0) AS popularity_index
FROM joined
GROUP BY track_genre, track_id
