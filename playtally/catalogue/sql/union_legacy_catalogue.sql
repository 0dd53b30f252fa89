-- The current and the legacy catalogue in one layout.
WITH stacked AS (
    SELECT 'current' AS origin, track_id, title, track_genre, artists, duration_ms, popularity
    FROM tracks
    UNION ALL
    SELECT 'legacy', track_id::VARCHAR, title, genre, artist,
        try_cast(round(duration * 1000) AS BIGINT), NULL
    FROM legacy_tracks
)
SELECT *,
    track_id IS NOT NULL AND count(DISTINCT origin) OVER (PARTITION BY track_id) = 2 AS in_both
FROM stacked
