-- Distinct listeners of the 1, 7 and 28 days that end on each date.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
active AS (
    SELECT DISTINCT
        user_id,
        listen_time::DATE AS day,
        min(listen_time::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM plays
),
dates AS (
    SELECT DISTINCT day AS listen_date FROM active
)
SELECT
    listen_date,
    count(DISTINCT user_id) FILTER (day = listen_date) AS listeners_1d,
    count(DISTINCT user_id) FILTER (day > listen_date - 7) AS listeners_7d,
    count(DISTINCT user_id) AS listeners_28d,
    count(DISTINCT user_id) FILTER (first_day = listen_date) AS new_listeners,
    listeners_1d / listeners_28d AS stickiness
FROM dates JOIN active ON day BETWEEN listen_date - 27 AND listen_date
GROUP BY listen_date
