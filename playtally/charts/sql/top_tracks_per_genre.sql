-- The ten most played tracks of each genre.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
catalogue AS (
    SELECT * FROM tracks WHERE COLUMNS(*) IS NOT NULL
),
genres AS (
    SELECT DISTINCT track_id, track_genre FROM catalogue
),
counted AS (
    SELECT track_genre, track_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM plays JOIN genres USING (track_id)
    GROUP BY ALL
)
SELECT
    track_genre,
    (row_number() OVER (PARTITION BY track_genre ORDER BY plays DESC, track_id))::INTEGER
        AS track_rank,
    track_id,
    plays,
    listeners,
    plays / sum(plays) OVER (PARTITION BY track_genre) AS genre_share
FROM counted
QUALIFY track_rank <= 10
