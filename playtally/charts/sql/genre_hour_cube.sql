-- Plays and listeners by genre, weekday and hour, with all subtotals.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
catalogue AS (
    SELECT * FROM tracks WHERE COLUMNS(*) IS NOT NULL
),
genres AS (
    SELECT DISTINCT track_id, track_genre FROM catalogue
),
cells AS (
    SELECT *, isodow(listen_time)::INTEGER AS weekday, hour(listen_time)::INTEGER AS hour
    FROM plays JOIN genres USING (track_id)
)
SELECT
    track_genre, weekday, hour,
    count(DISTINCT seq) AS plays,
    count(DISTINCT user_id) AS unique_listeners
FROM cells
GROUP BY CUBE (track_genre, weekday, hour)
HAVING count(*) > 0
