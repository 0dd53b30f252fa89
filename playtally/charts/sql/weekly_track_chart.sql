-- The weekly top 100 by audience.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
chart AS (
    SELECT
        date_trunc('week', listen_time)::DATE AS week_start,
        (row_number() OVER (
            PARTITION BY week_start ORDER BY count(DISTINCT user_id) DESC, count(*) DESC, track_id
        ))::INTEGER AS chart_rank,
        track_id,
        count(DISTINCT user_id) AS listeners,
        count(*) AS plays
    FROM plays
    GROUP BY week_start, track_id
    QUALIFY chart_rank <= 100
)
SELECT
    chart.*,
    min(earlier.chart_rank) FILTER (earlier.week_start = chart.week_start - 7) AS previous_rank,
    count(*)::INTEGER AS weeks_on_chart
FROM chart
JOIN chart AS earlier
    ON earlier.track_id = chart.track_id AND earlier.week_start <= chart.week_start
GROUP BY ALL
