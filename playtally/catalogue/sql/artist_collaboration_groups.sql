-- Groups of linked artists. Each name that has no smaller neighbour is passed along all links.
WITH RECURSIVE catalogue AS (
    SELECT * FROM tracks WHERE COLUMNS(*) IS NOT NULL
),
credits AS (
    SELECT DISTINCT artists, trim(name, ' ') AS artist
    FROM catalogue, unnest(string_split(artists, ';')) AS names (name)
    WHERE artist <> ''
),
links AS (
    SELECT DISTINCT one.artist, other.artist AS partner
    FROM credits AS one JOIN credits AS other USING (artists)
),
reached (artist, origin) AS (
    SELECT artist, artist FROM links GROUP BY artist HAVING min(partner) = artist
    UNION
    SELECT partner, origin FROM reached JOIN links USING (artist) WHERE origin < partner
),
grouped AS (
    SELECT artist, min(origin) AS group_id FROM reached GROUP BY artist
),
degrees AS (
    SELECT artist, count(*) - 1 AS collaborators FROM links GROUP BY artist
)
SELECT artist, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, collaborators
FROM grouped JOIN degrees USING (artist)
