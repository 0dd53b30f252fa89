-- Hourly KPIs per date, recomputed from all plays, and what the latest delivery did to each.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
catalogue AS (
    SELECT * FROM tracks WHERE COLUMNS(*) IS NOT NULL
),
credited AS (
    SELECT *,
        count(artists) OVER (PARTITION BY date_trunc('hour', listen_time), artists) AS credit_rows,
        delivered_at::DATE = (SELECT max(delivered_at)::DATE FROM streams) AS is_new
    FROM plays LEFT JOIN catalogue USING (track_id)
)
SELECT
    listen_time::DATE AS listen_date,
    hour(listen_time)::INTEGER AS hour,
    count(DISTINCT user_id) AS unique_listeners,
    first(artists ORDER BY credit_rows DESC, artists) AS top_artist_per_hour,
    count(DISTINCT track_id) / count(*) AS track_diversity_index,
    CASE
        WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged'
    END AS last_action
FROM credited
GROUP BY 1, 2
