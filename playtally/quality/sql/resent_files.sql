-- CSV files whose whole body landed before under another key.
SELECT
    object_key,
    first_value(object_key) OVER (PARTITION BY body ORDER BY modified_at, object_key)
        AS original_key,
    strlen(body) AS body_bytes,
    count(*) OVER (PARTITION BY body) AS copies
FROM stream_files
WHERE object_key LIKE '%.csv' AND body <> ''
QUALIFY object_key <> original_key
