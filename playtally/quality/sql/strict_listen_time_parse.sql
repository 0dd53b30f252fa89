-- The verdict on the times of each source file.
WITH missing AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS token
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
marked AS (
    SELECT *, listen_time IS NULL OR listen_time IN (FROM missing) AS is_missing FROM timed
)
SELECT
    source_file,
    count(*) AS n_rows,
    count(*) FILTER (is_missing) AS n_missing,
    count(*) FILTER (NOT is_missing AND parsed_time IS NULL) AS n_bad,
    n_bad = 0 AS accepted,
    if(accepted, min(parsed_time), NULL) AS first_time,
    if(accepted, max(parsed_time), NULL) AS last_time
FROM marked
GROUP BY source_file
