-- The genre KPIs of each listening date.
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
    SELECT *, count(*) OVER (PARTITION BY listen_time::DATE, track_id) AS play_count
    FROM plays JOIN scored USING (track_id)
)
SELECT
    listen_time::DATE AS listen_date,
    track_genre,
    count(*) AS joined_rows,
    sum(play_count)::BIGINT AS listen_count,
    avg(duration_ms) AS avg_track_duration,
    coalesce(sum(score), 0) AS popularity_index,
    first(track_id ORDER BY score DESC, seq) FILTER (score IS NOT NULL) AS track_id
FROM joined
GROUP BY 1, 2
