-- Each version of a catalogue row, per unbroken run of extracts that hold it.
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
runs AS (
    SELECT *,
        number - row_number() OVER (
            PARTITION BY track_id, title, track_genre, artists, duration_ms, popularity
            ORDER BY number
        ) AS run
    FROM sightings JOIN extracts USING (snapshot_date)
)
SELECT
    track_id, title, track_genre, artists, duration_ms, popularity,
    min(snapshot_date) AS valid_from,
    last(next_date ORDER BY number) AS valid_to,
    valid_to IS NULL AS is_current
FROM runs
GROUP BY track_id, title, track_genre, artists, duration_ms, popularity, run
