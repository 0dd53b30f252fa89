-- The tracks whose set of rows differs from that in the extract before.
WITH extracts AS (
    SELECT
        snapshot_date,
        row_number() OVER (ORDER BY snapshot_date) AS number,
        lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM track_snapshots)
),
sightings AS (
    SELECT DISTINCT * FROM track_snapshots WHERE track_id IS NOT NULL
),
present AS (
    SELECT snapshot_date, track_id, title, track_genre, artists, duration_ms, popularity
    FROM sightings JOIN extracts USING (snapshot_date)
    WHERE number > 1
),
past AS (
    SELECT
        next_date AS snapshot_date, track_id, title, track_genre, artists, duration_ms, popularity
    FROM sightings JOIN extracts USING (snapshot_date)
    WHERE next_date IS NOT NULL
),
changes AS (
    SELECT *, true AS added FROM (FROM present EXCEPT FROM past)
    UNION ALL
    SELECT *, false FROM (FROM past EXCEPT FROM present)
),
counted AS (
    SELECT
        snapshot_date,
        track_id,
        count(*) FILTER (added) AS rows_added,
        count(*) FILTER (NOT added) AS rows_removed
    FROM changes
    GROUP BY ALL
),
present_genres AS (
    SELECT snapshot_date, track_id, list_sort(list_distinct(list(track_genre))) AS new_genres
    FROM present
    GROUP BY ALL
),
past_genres AS (
    SELECT snapshot_date, track_id, list_sort(list_distinct(list(track_genre))) AS old_genres
    FROM past
    GROUP BY ALL
)
SELECT
    snapshot_date,
    track_id,
    CASE
        WHEN old_genres IS NULL THEN 'added' WHEN new_genres IS NULL THEN 'removed' ELSE 'changed'
    END AS change_type,
    rows_added,
    rows_removed,
    coalesce(old_genres, []) <> coalesce(new_genres, []) AS genres_changed
FROM counted
LEFT JOIN present_genres USING (snapshot_date, track_id)
LEFT JOIN past_genres USING (snapshot_date, track_id)
