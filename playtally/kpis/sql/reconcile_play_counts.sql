-- What became of each delivered row, per delivery date.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
catalogue AS (
    SELECT * FROM tracks WHERE COLUMNS(*) IS NOT NULL
),
classed AS (
    SELECT
        delivered_at::DATE AS delivery_date,
        (SELECT count(*) FROM catalogue WHERE catalogue.track_id = streams.track_id) AS listings,
        CASE
            WHEN seq NOT IN (SELECT seq FROM plays) THEN 'incomplete'
            WHEN track_id IN (SELECT track_id FROM catalogue) THEN 'matched'
            WHEN track_id IN (SELECT track_id FROM tracks) THEN 'dropped'
            ELSE 'unknown'
        END AS fate
    FROM streams
)
SELECT
    delivery_date,
    count(*) AS delivered,
    count(*) FILTER (fate = 'incomplete') AS incomplete,
    count(*) FILTER (fate = 'matched') AS matched,
    count(*) FILTER (fate = 'dropped') AS track_dropped,
    count(*) FILTER (fate = 'unknown') AS track_unknown,
    coalesce(sum(listings) FILTER (fate = 'matched'), 0)::BIGINT AS genre_rows,
    genre_rows + track_dropped + track_unknown AS hourly_rows
FROM classed
GROUP BY delivery_date
