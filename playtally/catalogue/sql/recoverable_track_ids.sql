-- Unmatched played ids that are listed ids once spaces, prefix, leading zeros and ".0" are gone.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
catalogue AS (
    SELECT * FROM tracks WHERE COLUMNS(*) IS NOT NULL
),
bare AS (
    SELECT track_id, regexp_replace(trim(track_id, ' '), '^[A-Za-z]+:|\.0+$', '', 'g') AS digits
    FROM plays ANTI JOIN catalogue USING (track_id)
)
SELECT track_id, coalesce(nullif(ltrim(digits, '0'), ''), '0') AS catalogue_id, count(*) AS plays
FROM bare
WHERE regexp_full_match(digits, '[0-9]+') AND catalogue_id IN (SELECT track_id FROM catalogue)
GROUP BY ALL
