-- The share of each sign-up cohort that plays in each later week.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
accounts AS (
    SELECT *,
        date_trunc('week', created_at)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY date_trunc('week', created_at)) AS cohort_size
    FROM users
)
SELECT
    cohort_week,
    ((listen_time::DATE - cohort_week) // 7)::INTEGER AS week_number,
    cohort_size,
    count(DISTINCT user_id) AS active_listeners,
    active_listeners / cohort_size AS retention
FROM plays JOIN accounts USING (user_id)
WHERE listen_time >= created_at
GROUP BY 1, 2, 3
