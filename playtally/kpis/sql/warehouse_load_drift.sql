-- Each figure as last loaded, from the plays delivered before that load, and from all plays.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
scored AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(popularity, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(popularity AS DOUBLE))
            THEN duration_ms * try_cast(popularity AS DOUBLE) / 100
        END AS score
    FROM (SELECT * FROM tracks WHERE COLUMNS(*) IS NOT NULL)
),
scopes AS (
    SELECT 'all' AS scope, * FROM plays
    UNION ALL
    SELECT 'genre', * FROM plays WHERE delivered_at < (SELECT max(loaded_at) FROM genre_kpi_loads)
    UNION ALL
    SELECT 'hour', * FROM plays WHERE delivered_at < (SELECT max(loaded_at) FROM hourly_kpi_loads)
),
joined AS (
    SELECT *, count(*) OVER (PARTITION BY scope, track_id) AS play_count
    FROM scopes LEFT JOIN scored USING (track_id)
),
genres AS (
    SELECT
        scope,
        track_genre AS group_key,
        [sum(play_count)::DOUBLE, avg(duration_ms), coalesce(sum(score), 0)] AS numbers
    FROM joined
    WHERE scope != 'hour'
    GROUP BY 1, 2
    UNION ALL
    SELECT 'loaded', track_genre, [listen_count::DOUBLE, avg_track_duration, popularity_index]
    FROM genre_kpi_loads
    WHERE loaded_at = (SELECT max(loaded_at) FROM genre_kpi_loads)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY track_genre)
),
hours AS (
    SELECT
        scope,
        hour(listen_time)::VARCHAR AS group_key,
        [count(DISTINCT user_id)::DOUBLE, count(DISTINCT track_id) / count(*)] AS numbers
    FROM joined
    WHERE scope != 'genre'
    GROUP BY 1, 2
    UNION ALL
    SELECT 'loaded', hour::VARCHAR, [unique_listeners::DOUBLE, track_diversity_index]
    FROM hourly_kpi_loads
    WHERE loaded_at = (SELECT max(loaded_at) FROM hourly_kpi_loads)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY hour)
),
figures AS (
    SELECT
        unnest(['listen_count', 'avg_track_duration', 'popularity_index']) AS figure,
        group_key,
        scope,
        unnest(numbers) AS number
    FROM genres
    UNION ALL
    SELECT unnest(['unique_listeners', 'track_diversity_index']), group_key, scope, unnest(numbers)
    FROM hours
),
compared AS (
    SELECT
        figure,
        group_key,
        max(number) FILTER (scope = 'loaded' AND isfinite(number)) AS previous_value,
        max(number) FILTER (scope IN ('genre', 'hour')) AS baseline_value,
        max(number) FILTER (scope = 'all') AS current_value
    FROM figures
    WHERE group_key IS NOT NULL
    GROUP BY 1, 2
)
SELECT *,
    CASE
        WHEN current_value IS NULL THEN 'gone'
        WHEN previous_value IS NULL THEN 'new'
        WHEN baseline_value IS NULL THEN 'drift'
        WHEN abs(baseline_value - previous_value) > 0.01 * abs(previous_value) THEN 'drift'
        ELSE 'explained'
    END AS status
FROM compared
