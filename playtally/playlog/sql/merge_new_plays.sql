-- The distinct plays of the log, and the partners' valid plays that it lacks.
WITH missing AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS token
),
plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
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
logged AS (
    SELECT DISTINCT user_id, track_id, listen_time FROM plays
),
partner AS (
    SELECT try_cast(user_id AS BIGINT), track_id, parsed_time
    FROM timed
    WHERE regexp_full_match(user_id, '[0-9]{1,18}')
        AND track_id NOT IN (FROM missing)
        AND parsed_time IS NOT NULL
)
SELECT *, 'log' AS origin FROM logged
UNION ALL
SELECT *, 'partner' FROM (FROM partner EXCEPT FROM logged)
