-- The hourly KPIs rounded to six places in whole numbers, and whether they fit the warehouse.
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
    try_cast(count(DISTINCT user_id) AS INTEGER) AS unique_listeners,
    first(artists ORDER BY credit_rows DESC, artists) AS top_artist_per_hour,
    (
        ((2000000 * count(DISTINCT track_id) + count(*)) // (2 * count(*))) * 0.000001
    )::DECIMAL(10, 6) AS track_diversity_index,
    unique_listeners IS NOT NULL AND coalesce(length(top_artist_per_hour), 0) <= 255 AS fits
FROM credited
GROUP BY 1
