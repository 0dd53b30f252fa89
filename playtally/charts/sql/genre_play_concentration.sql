-- How each genre's plays are spread over its tracks.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
catalogue AS (
    SELECT * FROM tracks WHERE COLUMNS(*) IS NOT NULL
),
genres AS (
    SELECT DISTINCT track_id, track_genre FROM catalogue
),
counted AS (
    SELECT
        track_genre,
        count(*) AS n,
        sum(count(*)) OVER (PARTITION BY track_genre) AS total,
        sum(count(*)) OVER (PARTITION BY track_genre ORDER BY count(*) DESC, track_id) AS so_far
    FROM plays JOIN genres USING (track_id)
    GROUP BY track_genre, track_id
)
SELECT
    track_genre,
    sum(n)::BIGINT AS plays,
    count(*) AS tracks_played,
    count(*) / sum(n) AS track_diversity_index,
    max(n / total) AS top_track_share,
    1 / sum(pow(n / total, 2)) AS effective_tracks,
    1 + count(*) FILTER (2 * so_far < total) AS tracks_for_half
FROM counted
GROUP BY track_genre
