-- The narrowest type of each raw column, per file and overall.
WITH missing AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS token
),
cells AS (
    SELECT source_file, column_name, if(cell IN (FROM missing), NULL, trim(cell, ' ')) AS text
    FROM raw_streams
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (user_id, track_id, listen_time))
),
judged AS (
    SELECT
        source_file,
        column_name,
        count(text) AS n_values,
        count(*) - count(text) AS n_missing,
        CASE
            WHEN n_values = 0 THEN 'void'
            WHEN n_values = count(*) FILTER (
                regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
            ) THEN 'bigint'
            WHEN n_values = count(*) FILTER (
                regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(text AS DOUBLE))
            ) THEN 'double'
            ELSE 'string'
        END AS inferred_type
    FROM cells
    GROUP BY GROUPING SETS ((source_file, column_name), (column_name))
)
SELECT per_file.*, overall.inferred_type AS overall_type
FROM judged AS per_file JOIN judged AS overall USING (column_name)
WHERE per_file.source_file IS NOT NULL AND overall.source_file IS NULL
