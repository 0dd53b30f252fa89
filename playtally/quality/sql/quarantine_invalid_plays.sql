-- The raw plays that fail a check, with the checks that they fail.
WITH timed AS (
    SELECT *,
        CASE
            WHEN listen_time NOT LIKE '0000%' AND regexp_full_match(
                listen_time,
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                    || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
            )
            THEN try_cast(regexp_extract(listen_time, '^.{19}(\.\d+)?') AS TIMESTAMP)
        END AS parsed_time
    FROM raw_streams
),
checked AS (
    SELECT *,
        regexp_full_match(user_id, '\pN+') IS NOT TRUE AS bad_user,
        regexp_full_match(track_id, '\pN+') IS NOT TRUE AS bad_track,
        parsed_time IS NULL AS bad_time
    FROM timed
)
SELECT user_id, track_id, listen_time, source_file,
    concat_ws(
        ',',
        if(bad_user, 'invalid_user_id', NULL),
        if(bad_track, 'invalid_track_id', NULL),
        if(bad_time, 'invalid_timestamp', NULL)
    ) AS reasons
FROM checked
WHERE bad_user OR bad_track OR bad_time
