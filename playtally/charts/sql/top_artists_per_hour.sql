-- The five most played artists of each hour of day.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
catalogue AS (
    SELECT * FROM tracks WHERE COLUMNS(*) IS NOT NULL
),
credits AS (
    SELECT DISTINCT track_id, trim(name, ' ') AS artist
    FROM catalogue, unnest(string_split(artists, ';')) AS names (name)
    WHERE artist <> ''
),
counted AS (
    SELECT hour(listen_time)::INTEGER AS hour, artist, count(*) AS plays
    FROM plays JOIN credits USING (track_id)
    GROUP BY ALL
),
totals AS (
    SELECT hour(listen_time)::INTEGER AS hour, count(*) AS hour_plays FROM plays GROUP BY ALL
)
SELECT
    hour,
    (row_number() OVER (PARTITION BY hour ORDER BY plays DESC, artist))::INTEGER AS artist_rank,
    artist,
    plays,
    plays / hour_plays AS hour_share
FROM counted JOIN totals USING (hour)
QUALIFY artist_rank <= 5
