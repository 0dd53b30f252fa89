-- The credits on at least 1% of the matched rows of an hour of day.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
catalogue AS (
    SELECT * FROM tracks WHERE COLUMNS(*) IS NOT NULL
),
counted AS (
    SELECT hour(listen_time)::INTEGER AS hour, artists, count(*) AS n
    FROM plays JOIN catalogue USING (track_id)
    GROUP BY ALL
)
SELECT hour, artists, (sum(n) OVER (PARTITION BY hour))::BIGINT AS hour_rows, n AS estimated_rows
FROM counted
QUALIFY 100 * n >= hour_rows
