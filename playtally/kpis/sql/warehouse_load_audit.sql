-- Each date's warehouse loads, and the plays that no complete load had covered when it began.
WITH loaded AS (
    SELECT 'genre' AS kind, loaded_at, track_genre AS group_key FROM genre_kpi_loads
    UNION ALL
    SELECT 'hourly', loaded_at, hour::VARCHAR FROM hourly_kpi_loads
),
loads AS (
    SELECT loaded_at, count(DISTINCT kind) = 2 AS complete FROM loaded GROUP BY 1
),
copies AS (
    SELECT loaded_at::DATE AS day, count(*) - 1 AS surplus FROM loaded GROUP BY 1, kind, group_key
),
calendar AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS load_date
    FROM (SELECT min(loaded_at)::DATE AS first_day, max(loaded_at)::DATE AS last_day FROM loads)
),
dates AS (
    SELECT
        load_date,
        (SELECT count(*) FROM loads WHERE loaded_at::DATE = load_date) AS loads,
        (SELECT count(*) FROM loads WHERE loaded_at::DATE = load_date AND complete)
            AS complete_loads,
        coalesce((SELECT sum(surplus) FROM copies WHERE day = load_date), 0)::BIGINT
            AS surplus_rows,
        (SELECT max(loaded_at) FROM loads WHERE loaded_at::DATE <= load_date AND complete)
            AS last_complete
    FROM calendar
),
plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    load_date,
    loads,
    complete_loads,
    surplus_rows,
    CASE
        WHEN loads = 0 THEN 'missed'
        WHEN complete_loads = 0 THEN 'partial'
        WHEN surplus_rows > 0 THEN 'repeated'
        ELSE 'ok'
    END AS status,
    last_complete,
    (
        SELECT count(*) FROM plays
        WHERE delivered_at < load_date AND (last_complete IS NULL OR delivered_at >= last_complete)
    ) AS overdue_plays
FROM dates
