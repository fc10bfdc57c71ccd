WITH unlinked AS (
    SELECT id, lat, lng, lower(trim(regexp_replace(name, ' +', ' ', 'g'), ' ')) AS name_key
    FROM places
    WHERE coalesce(yelp_url, '') = ''
), catalog AS (
    SELECT business_id, url, coordinates.latitude AS lat, coordinates.longitude AS lng,
        lower(trim(regexp_replace(name, ' +', ' ', 'g'), ' ')) AS name_key
    FROM businesses
    WHERE url <> ''
), near AS (
    SELECT p.id, b.business_id, b.url, p.name_key AS ours, b.name_key AS theirs,
        round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.lat - p.lat) / 2), 2)
            + cos(radians(b.lat)) * cos(radians(p.lat)) * pow(sin(radians(b.lng - p.lng) / 2), 2)))))::BIGINT
                AS distance_m
    FROM unlinked p JOIN catalog b ON b.lat BETWEEN p.lat - 0.002 AND p.lat + 0.002
    WHERE abs(p.lat) <= 90 AND abs(p.lng) <= 180 AND p.lat <> 0 AND p.lng <> 0
        AND abs(b.lat) <= 90 AND abs(b.lng) <= 180 AND b.lat <> 0 AND b.lng <> 0
        AND ours <> '' AND theirs <> '' AND distance_m <= 200
), compared AS (
    -- DuckDB counts edits in bytes, so each character of a pair is first given a one-byte stand-in.
    SELECT *, array_to_string(list_distinct(string_split(ours || theirs, '')), '') AS characters,
        array_to_string([chr(n::INTEGER) FOR n IN range(1, 128)], '') AS stand_ins,
        levenshtein(translate(ours, characters, stand_ins), translate(theirs, characters, stand_ins))::INTEGER AS edits
    FROM near
), best AS (
    SELECT * FROM compared
    WHERE 3 * edits <= greatest(length(ours), length(theirs))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY edits, distance_m, business_id) = 1
)
SELECT id, business_id, edits, distance_m, url AS yelp_url FROM unlinked LEFT JOIN best USING (id)
