-- KPIs per single artist.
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
lengths AS (
    SELECT track_id, max(duration_ms) AS longest FROM catalogue GROUP BY track_id
),
credited AS (
    SELECT *, count(*) OVER (PARTITION BY artist, track_id) AS track_plays
    FROM plays JOIN credits USING (track_id) JOIN lengths USING (track_id)
)
SELECT
    artist,
    count(*) AS plays,
    count(DISTINCT user_id) AS unique_listeners,
    count(DISTINCT track_id) AS tracks_played,
    avg(longest) AS avg_track_duration,
    first(track_id ORDER BY track_plays DESC, track_id) AS top_track_id
FROM credited
GROUP BY artist
