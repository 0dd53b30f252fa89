-- Genres that differ from a commoner one only in case or spacing.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
genres AS (
    SELECT DISTINCT track_id, track_genre FROM tracks WHERE COLUMNS(*) IS NOT NULL
),
counted AS (
    SELECT track_genre, count(DISTINCT track_id) AS tracks, count(seq) AS plays
    FROM genres LEFT JOIN plays USING (track_id)
    GROUP BY track_genre
)
SELECT
    track_genre,
    first_value(track_genre) OVER (
        PARTITION BY [word FOR word IN string_split(lower(track_genre), ' ') IF word <> '']
        ORDER BY tracks DESC, track_genre
    ) AS main_spelling,
    tracks,
    plays
FROM counted
QUALIFY track_genre <> main_spelling
