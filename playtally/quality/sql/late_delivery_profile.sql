-- Delivery lags in seconds per listening date.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
lags AS (
    SELECT
        listen_time::DATE AS listen_date,
        delivered_at::DATE AS delivery_date,
        (epoch_us(delivered_at) - epoch_us(listen_time)) / 1e6 AS seconds
    FROM plays
),
ranked AS (
    SELECT *,
        count(*) OVER (PARTITION BY listen_date ORDER BY seconds) AS not_above,
        count(*) OVER (PARTITION BY listen_date) AS n
    FROM lags
)
SELECT
    listen_date,
    count(*) AS plays,
    count(*) FILTER (seconds < 0) AS clock_ahead,
    count(*) FILTER (delivery_date > listen_date) AS after_midnight,
    min(seconds) FILTER (100 * not_above >= 50 * n) AS median_lag,
    min(seconds) FILTER (100 * not_above >= 95 * n) AS p95_lag,
    max(seconds) AS max_lag
FROM ranked
GROUP BY listen_date
