-- Whether each source has and fills the columns that the KPIs need.
WITH required AS (
    SELECT 'users' AS table_name, 'user_id' AS column_name
    UNION ALL
    SELECT name, unnest(['track_id', 'track_genre', 'artists', 'duration_ms', 'popularity'])
    FROM (VALUES ('tracks'), ('legacy_tracks')) AS catalogues (name)
    UNION ALL
    SELECT name, unnest(['user_id', 'track_id', 'listen_time'])
    FROM (VALUES ('streams'), ('raw_streams')) AS logs (name)
),
sizes AS (
    SELECT 'users' AS table_name, count(*) AS n_rows FROM users
    UNION ALL
    SELECT 'tracks' AS table_name, count(*) AS n_rows FROM tracks
    UNION ALL
    SELECT 'legacy_tracks' AS table_name, count(*) AS n_rows FROM legacy_tracks
    UNION ALL
    SELECT 'streams' AS table_name, count(*) AS n_rows FROM streams
    UNION ALL
    SELECT 'raw_streams' AS table_name, count(*) AS n_rows FROM raw_streams
),
found AS (
    SELECT 'users' AS table_name, column_name, column_type, filled_rows
    FROM (SELECT count(COLUMNS(*)) FROM users)
    UNPIVOT (filled_rows FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE users) USING (column_name)
    UNION ALL
    SELECT 'tracks' AS table_name, column_name, column_type, filled_rows
    FROM (SELECT count(COLUMNS(*)) FROM tracks)
    UNPIVOT (filled_rows FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE tracks) USING (column_name)
    UNION ALL
    SELECT 'legacy_tracks' AS table_name, column_name, column_type, filled_rows
    FROM (SELECT count(COLUMNS(*)) FROM legacy_tracks)
    UNPIVOT (filled_rows FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE legacy_tracks) USING (column_name)
    UNION ALL
    SELECT 'streams' AS table_name, column_name, column_type, filled_rows
    FROM (SELECT count(COLUMNS(*)) FROM streams)
    UNPIVOT (filled_rows FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE streams) USING (column_name)
    UNION ALL
    SELECT 'raw_streams' AS table_name, column_name, column_type, filled_rows
    FROM (SELECT count(COLUMNS(*)) FROM raw_streams)
    UNPIVOT (filled_rows FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE raw_streams) USING (column_name)
)
SELECT
    table_name,
    column_name,
    column_type IS NOT NULL AS present,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type)
    END AS data_type,
    filled_rows,
    n_rows
FROM required JOIN sizes USING (table_name) LEFT JOIN found USING (table_name, column_name)
