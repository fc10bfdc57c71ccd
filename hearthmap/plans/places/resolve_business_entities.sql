WITH RECURSIVE clues AS (
    SELECT id, nullif(yelp_url, '') AS url,
        nullif(lower(trim(regexp_replace(name, ' +', ' ', 'g'), ' ')), '') AS name,
        nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone
    FROM places
), links AS MATERIALIZED (
    SELECT one.id AS a, other.id AS b FROM clues one JOIN clues other USING (url)
    UNION
    SELECT a, b FROM neighboring_places JOIN clues one ON one.id = a JOIN clues other ON other.id = b
    WHERE distance_m <= 100 AND (one.name = other.name OR one.phone = other.phone)
), reached(id, origin) AS (
    SELECT id, id FROM places
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id WHERE origin < b
)
SELECT id, min(origin) AS entity_id, count(*) OVER (PARTITION BY min(origin)) AS entity_size
FROM reached
GROUP BY id
