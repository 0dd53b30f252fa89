-- Skips and completion per track, from the time to each listener's next play.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
catalogue AS (
    SELECT * FROM tracks WHERE COLUMNS(*) IS NOT NULL
),
distinct_plays AS (
    SELECT user_id, track_id, listen_time, min(seq) AS seq FROM plays GROUP BY ALL
),
neighbours AS (
    SELECT *,
        lead(track_id) OVER history AS next_track_id,
        epoch_us(lead(listen_time) OVER history) - epoch_us(listen_time) AS gap_us
    FROM distinct_plays
    WINDOW history AS (PARTITION BY user_id ORDER BY listen_time, seq)
    QUALIFY gap_us <= 1800 * 1000000
),
lengths AS (
    SELECT track_id, max(duration_ms)::HUGEINT * 1000 AS length_us FROM catalogue GROUP BY track_id
)
SELECT
    track_id,
    count(*) AS judged_plays,
    count(*) FILTER (gap_us < 30 * 1000000 AND gap_us < length_us) AS skips,
    skips / judged_plays AS skip_rate,
    avg(least(gap_us / length_us, 1)) AS avg_completion
FROM neighbours JOIN lengths USING (track_id)
WHERE length_us > 0
GROUP BY track_id
