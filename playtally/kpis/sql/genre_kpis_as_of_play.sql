-- Genre KPIs with each play joined to the last extract on or before its date.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
catalogue AS (
    SELECT * FROM track_snapshots WHERE COLUMNS(*) IS NOT NULL
),
scored AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(popularity, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(popularity AS DOUBLE))
            THEN try_cast(popularity AS DOUBLE)
        END AS percent,
        duration_ms * percent / 100 AS score
    FROM catalogue
),
dated AS (
    SELECT *
    FROM plays ASOF JOIN (SELECT DISTINCT snapshot_date FROM track_snapshots)
        ON listen_time::DATE >= snapshot_date
)
SELECT
    track_genre,
    count(*) AS joined_rows,
    count(DISTINCT user_id) AS unique_listeners,
    avg(duration_ms) AS avg_track_duration,
    coalesce(sum(score), 0) AS popularity_index
FROM dated JOIN scored USING (snapshot_date, track_id)
GROUP BY track_genre
