-- Users and tracks, stacked, with null for each missing-value token.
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
listings AS (
    SELECT
        if(track_id IN (FROM missing), NULL, track_id) AS track_id,
        if(title IN (FROM missing), NULL, title) AS title,
        if(track_genre IN (FROM missing), NULL, track_genre) AS track_genre,
        if(artists IN (FROM missing), NULL, artists) AS artists,
        duration_ms,
        if(popularity IN (FROM missing), NULL, popularity) AS popularity
    FROM tracks
)
SELECT 'users' AS table_name, * FROM accounts
UNION ALL BY NAME
SELECT 'tracks' AS table_name, * FROM listings
