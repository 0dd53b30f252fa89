-- The rows of the latest extract that holds each track.
WITH sightings AS (
    SELECT DISTINCT * FROM track_snapshots WHERE track_id IS NOT NULL
)
SELECT
    track_id, title, track_genre, artists, duration_ms, popularity,
    min(snapshot_date) OVER (PARTITION BY track_id) AS first_seen,
    max(snapshot_date) OVER (PARTITION BY track_id) AS last_seen,
    snapshot_date = (SELECT max(snapshot_date) FROM track_snapshots) AS active
FROM sightings
QUALIFY snapshot_date = last_seen
