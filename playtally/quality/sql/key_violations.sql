-- Null and repeated keys.
WITH key_counts AS (
    SELECT 'streams' AS table_name, user_id, track_id, listen_time, count(*) AS n_rows,
        user_id IS NULL OR track_id IS NULL OR listen_time IS NULL AS has_null
    FROM streams GROUP BY user_id, track_id, listen_time
    UNION ALL
    SELECT 'users', user_id, NULL, NULL, count(*), user_id IS NULL FROM users GROUP BY user_id
    UNION ALL
    SELECT 'tracks', NULL, track_id, NULL, count(*), track_id IS NULL FROM tracks GROUP BY track_id
)
SELECT
    table_name, user_id, track_id, listen_time,
    if(has_null, 'null_key', 'duplicate_key') AS violation, n_rows
FROM key_counts
WHERE has_null OR n_rows > 1
