-- The verdict on each rule and table under the default limits.
WITH tallies AS (
    SELECT
        'users' AS table_name,
        count(*) AS n_rows,
        (count(*) = 0)::BIGINT AS not_empty,
        count(*) - (SELECT count(*) FROM users WHERE COLUMNS(*) IS NOT NULL) AS incomplete_rows,
        count(*) - (
            SELECT count(*) FROM (SELECT DISTINCT * FROM users)
        ) AS duplicate_rows,
        count(*) - count(DISTINCT user_id) AS primary_key,
        count(*) - count(*) FILTER (
            regexp_full_match(user_id::VARCHAR, '\pN+')
        ) AS invalid_ids
    FROM users
    UNION ALL
    SELECT
        'tracks' AS table_name,
        count(*) AS n_rows,
        (count(*) = 0)::BIGINT AS not_empty,
        count(*) - (SELECT count(*) FROM tracks WHERE COLUMNS(*) IS NOT NULL) AS incomplete_rows,
        count(*) - (
            SELECT count(*) FROM (SELECT DISTINCT * FROM tracks)
        ) AS duplicate_rows,
        count(*) - count(DISTINCT track_id) AS primary_key,
        count(*) - count(*) FILTER (
            regexp_full_match(track_id::VARCHAR, '\pN+')
        ) AS invalid_ids
    FROM tracks
    UNION ALL
    SELECT
        'streams' AS table_name,
        count(*) AS n_rows,
        (count(*) = 0)::BIGINT AS not_empty,
        count(*) - (SELECT count(*) FROM streams WHERE COLUMNS(*) IS NOT NULL) AS incomplete_rows,
        count(*) - (
            SELECT count(*) FROM (SELECT DISTINCT user_id, track_id, listen_time FROM streams)
        ) AS duplicate_rows,
        count(*) - count(DISTINCT seq) AS primary_key,
        count(*) - count(*) FILTER (
            regexp_full_match(user_id::VARCHAR, '\pN+')
            AND regexp_full_match(track_id::VARCHAR, '\pN+')
        ) AS invalid_ids
    FROM streams
),
verdicts AS (
    SELECT
        table_name, rule_name, n_rows, violations,
        if(rule_name IN ('not_empty', 'primary_key'), 0, n_rows // 20) AS allowed,
        violations <= allowed AS passed
    FROM tallies UNPIVOT (
        violations
        FOR rule_name IN (not_empty, incomplete_rows, duplicate_rows, primary_key, invalid_ids)
    )
)
SELECT *, bool_and(passed) OVER () AS gate_open FROM verdicts
