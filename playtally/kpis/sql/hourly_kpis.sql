-- The hour-of-day KPI table, from single plays joined to the catalogue.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
catalogue AS (
    SELECT * FROM tracks WHERE COLUMNS(*) IS NOT NULL
),
credited AS (
    SELECT *, count(artists) OVER (PARTITION BY hour(listen_time), artists) AS credit_rows
    FROM plays LEFT JOIN catalogue USING (track_id)
)
SELECT
    hour(listen_time)::INTEGER AS hour,
    count(DISTINCT user_id) AS unique_listeners,
    first(artists ORDER BY credit_rows DESC, artists) AS top_artist_per_hour,
    count(DISTINCT track_id) / count(*) AS track_diversity_index
FROM credited
GROUP BY 1
