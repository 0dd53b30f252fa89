-- Each clock hour's plays against the median of the seven dates before.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
volumes AS (
    SELECT date_trunc('hour', listen_time) AS hour_start, count(*) AS n FROM plays GROUP BY 1
),
hours AS (
    SELECT DISTINCT hour_start + to_days(ahead::INTEGER) AS hour_start
    FROM volumes, range(8) AS days (ahead)
),
compared AS (
    SELECT
        hours.hour_start,
        coalesce(max(n) FILTER (back = 0), 0) AS plays,
        quantile_disc(coalesce(n, 0), 0.5) FILTER (back > 0) AS baseline
    FROM (SELECT hour_start, unnest(range(8))::INTEGER AS back FROM hours) AS hours
    LEFT JOIN volumes ON volumes.hour_start = hours.hour_start - to_days(back)
    GROUP BY 1
)
SELECT *,
    CASE
        WHEN baseline = 0 THEN 'no_baseline'
        WHEN plays < baseline / 2 THEN 'drop'
        WHEN plays > baseline * 2 THEN 'spike'
        ELSE 'normal'
    END AS status
FROM compared
WHERE (plays > 0 OR baseline > 0) AND hour_start <= (SELECT max(hour_start) FROM volumes)
