-- Missing values, copies, types, invalid ids and invalid times of the raw tables.
WITH missing AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS token
),
accounts AS (
    SELECT user_id, if(username IN (FROM missing), NULL, username) AS username, created_at
    FROM users
),
raw_plays AS (
    SELECT
        if(user_id IN (FROM missing), NULL, user_id) AS user_id,
        if(track_id IN (FROM missing), NULL, track_id) AS track_id,
        if(listen_time IN (FROM missing), NULL, listen_time) AS listen_time
    FROM raw_streams
),
listings AS (
    SELECT
        if(track_id IN (FROM missing), NULL, track_id) AS track_id,
        if(title IN (FROM missing), NULL, title) AS title,
        if(track_genre IN (FROM missing), NULL, track_genre) AS track_genre,
        if(artists IN (FROM missing), NULL, artists) AS artists,
        duration_ms,
        if(popularity IN (FROM missing), NULL, popularity) AS popularity
    FROM tracks
),
timed AS (
    SELECT *,
        CASE
            WHEN listen_time NOT LIKE '0000%' AND regexp_full_match(
                listen_time,
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                    || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
            )
            THEN try_cast(regexp_extract(listen_time, '^.{19}(\.\d+)?') AS TIMESTAMP)
        END AS parsed_time
    FROM raw_streams
),
cells AS (
    SELECT 'users' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM accounts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_streams' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_plays)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tracks' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM listings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
copies AS (
    SELECT 'users' AS table_name,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS n
    FROM accounts
    UNION ALL
    SELECT 'raw_streams' AS table_name,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_plays)) AS n
    FROM raw_plays
    UNION ALL
    SELECT 'tracks' AS table_name,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listings)) AS n
    FROM listings
),
layout AS (
    SELECT 'users' AS table_name, column_name, column_type FROM (DESCRIBE users)
    UNION ALL
    SELECT 'raw_streams' AS table_name, column_name, column_type FROM (DESCRIBE raw_streams)
    UNION ALL
    SELECT 'tracks' AS table_name, column_name, column_type FROM (DESCRIBE tracks)
),
per_column AS (
    SELECT
        layout.*,
        count(cells.column_name) - count(cell) AS n_missing,
        count(cells.column_name) FILTER (regexp_full_match(cell, '\pN+') IS NOT TRUE) AS n_invalid
    FROM layout LEFT JOIN cells USING (table_name, column_name)
    WHERE layout.column_name <> 'source_file'
    GROUP BY ALL
)
SELECT table_name, 'missing_values' AS check_name, column_name, n_missing AS n, NULL AS detail
FROM per_column
UNION ALL
SELECT table_name, 'duplicate_rows', NULL, n, NULL FROM copies
UNION ALL
SELECT table_name, 'data_types', column_name, NULL,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type)
    END
FROM per_column
UNION ALL
SELECT table_name, 'invalid_' || column_name || 's', column_name, n_invalid, NULL
FROM per_column
WHERE column_name IN ('user_id', 'track_id')
UNION ALL
SELECT 'raw_streams', 'invalid_timestamps', 'listen_time', count(*) - count(parsed_time), NULL
FROM timed
