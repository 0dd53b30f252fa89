-- The smallest length that each share of a genre's joined rows does not exceed.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
catalogue AS (
    SELECT * FROM tracks WHERE COLUMNS(*) IS NOT NULL
),
ranked AS (
    SELECT
        track_genre,
        duration_ms,
        count(*) OVER (PARTITION BY track_genre ORDER BY duration_ms) AS not_above,
        count(*) OVER (PARTITION BY track_genre) AS joined_rows
    FROM plays JOIN catalogue USING (track_id)
)
SELECT track_genre, pct, joined_rows, min(duration_ms) AS duration_ms
FROM (SELECT *, unnest([25, 50, 75, 90, 99]) AS pct FROM ranked)
WHERE 100 * not_above >= pct * joined_rows
GROUP BY ALL
