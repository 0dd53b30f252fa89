-- The verdict on each table under both keys of the catalogue, and what an open gate writes.
WITH missing AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS token
),
accounts AS (SELECT * FROM users WHERE COLUMNS(*)::VARCHAR NOT IN (FROM missing)),
plays AS (SELECT * FROM streams WHERE COLUMNS(*)::VARCHAR NOT IN (FROM missing)),
catalogue AS (SELECT * FROM tracks WHERE COLUMNS(*)::VARCHAR NOT IN (FROM missing)),
counted AS (
    SELECT
        ['per_track', 'per_genre'] AS policies,
        'users' AS table_name,
        0 AS percent,
        (SELECT count(*) FROM users) AS n_rows,
        count(*) AS complete,
        count(DISTINCT user_id) AS n_keys
    FROM accounts
    UNION ALL
    SELECT
        ['per_track', 'per_genre'], 'streams', 5, (SELECT count(*) FROM streams), count(*),
        count(DISTINCT (user_id, track_id, listen_time))
    FROM plays
    UNION ALL
    SELECT
        ['per_track'], 'tracks', 5, (SELECT count(*) FROM tracks), count(*),
        count(DISTINCT track_id)
    FROM catalogue
    UNION ALL
    SELECT
        ['per_genre'], 'tracks', 5, (SELECT count(*) FROM tracks), count(*),
        count(DISTINCT (track_id, track_genre))
    FROM catalogue
),
verdicts AS (
    SELECT
        unnest(policies) AS policy,
        table_name,
        n_rows,
        n_rows - complete AS incomplete_rows,
        complete - n_keys AS repeated_keys,
        n_rows > 0 AND 100 * (n_rows - complete) <= 15 * n_rows
            AND 100 * (complete - n_keys) <= percent * n_rows AS passed
    FROM counted
),
joined AS (
    SELECT *, count(*) OVER (PARTITION BY track_id) AS play_count
    FROM plays JOIN catalogue USING (track_id)
)
SELECT *,
    if(gate_open, (SELECT count(DISTINCT track_genre) FROM joined), 0) AS genre_rows,
    if(gate_open, (SELECT count(DISTINCT hour(listen_time)) FROM plays), 0) AS hourly_rows,
    if(gate_open, (SELECT coalesce(sum(play_count), 0) FROM joined), 0)::BIGINT
        AS total_listen_count
FROM (SELECT *, bool_and(passed) OVER (PARTITION BY policy) AS gate_open FROM verdicts)
