-- Each CSV file's normalised header and what is wrong with it.
WITH lines AS (
    SELECT object_key, unnest(found) AS line, generate_subscripts(found, 1) AS n
    FROM (
        SELECT
            object_key,
            regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+')
                AS found
        FROM stream_files
        WHERE object_key LIKE '%.csv'
    )
),
parsed AS (
    SELECT object_key, n, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1)
    ] AS fields
    FROM lines
),
headers AS (
    SELECT object_key, [replace(lower(field), ' ', '_') FOR field IN fields] AS names
    FROM parsed
    WHERE n = 1
),
files AS (
    SELECT object_key, coalesce(names, []) AS names
    FROM stream_files LEFT JOIN headers USING (object_key)
    WHERE object_key LIKE '%.csv'
)
SELECT
    object_key,
    coalesce(array_to_string(names, ','), '') AS header,
    len(names)::INTEGER AS n_columns,
    list_unique(names) < len(names) AS has_collision,
    concat_ws(
        ',',
        if(list_contains(names, 'user_id'), NULL, 'user_id'),
        if(list_contains(names, 'track_id'), NULL, 'track_id'),
        if(list_contains(names, 'listen_time'), NULL, 'listen_time')
    ) AS missing_columns,
    NOT has_collision AND missing_columns = '' AS usable
FROM files
