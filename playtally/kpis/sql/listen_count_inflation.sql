-- Each genre's published listen count beside its true plays.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
catalogue AS (
    SELECT * FROM tracks WHERE COLUMNS(*) IS NOT NULL
),
joined AS (
    SELECT *, count(*) OVER (PARTITION BY track_id) AS play_count
    FROM plays JOIN catalogue USING (track_id)
),
totals AS (
    SELECT
        track_genre,
        sum(play_count)::BIGINT AS listen_count,
        count(*) AS joined_rows,
        count(DISTINCT seq) AS plays,
        count(DISTINCT (user_id, track_id, listen_time)) AS distinct_plays
    FROM joined
    GROUP BY track_genre
)
SELECT *,
    listen_count / distinct_plays AS inflation,
    (rank() OVER (ORDER BY listen_count DESC))::INTEGER AS published_rank,
    (rank() OVER (ORDER BY distinct_plays DESC))::INTEGER AS true_rank
FROM totals
