-- The attributes on which a track's rows disagree.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
cells AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tracks)
    UNPIVOT (cell FOR attribute IN (title, artists, duration_ms, popularity))
    WHERE track_id IS NOT NULL
)
SELECT
    track_id,
    attribute,
    count(DISTINCT cell) AS n_values,
    min(cell) AS min_value,
    max(cell) AS max_value,
    (SELECT count(*) FROM plays WHERE plays.track_id = cells.track_id) AS plays
FROM cells
GROUP BY track_id, attribute
HAVING n_values > 1
