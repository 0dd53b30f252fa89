-- The rows of the three sources that have no missing value, stacked.
WITH missing AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS token
)
SELECT 'users' AS table_name, * FROM users WHERE COLUMNS(*)::VARCHAR NOT IN (FROM missing)
UNION ALL BY NAME
SELECT 'tracks' AS table_name, * FROM tracks WHERE COLUMNS(*)::VARCHAR NOT IN (FROM missing)
UNION ALL BY NAME
SELECT 'streams' AS table_name, * FROM streams WHERE COLUMNS(*)::VARCHAR NOT IN (FROM missing)
