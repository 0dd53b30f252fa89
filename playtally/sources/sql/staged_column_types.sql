-- The type that each source column gets when its staged text is read without a schema.
WITH missing AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS token
),
layout AS (
    SELECT 'users' AS table_name, column_name, column_type FROM (DESCRIBE users)
    UNION ALL
    SELECT 'tracks', column_name, column_type FROM (DESCRIBE tracks)
    UNION ALL
    SELECT 'legacy_tracks', column_name, column_type FROM (DESCRIBE legacy_tracks)
),
cells AS (
    SELECT 'users' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM users) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tracks', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tracks) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'legacy_tracks', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM legacy_tracks)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type)
    END AS source_type,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(*) FILTER (
            regexp_full_match(cell, ' *[+-]?\d+ *') AND try_cast(cell AS BIGINT) IS NOT NULL
        ) THEN 'bigint'
        WHEN count(*) FILTER (
            regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(cell AS DOUBLE))
        ) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS n_values
FROM layout
LEFT JOIN (FROM cells WHERE cell NOT IN (FROM missing)) USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
