WITH gaps AS (
    SELECT market, zip, category
    FROM ingest_searches ANTI JOIN (SELECT * FROM places WHERE rating BETWEEN 4 AND 5) USING (zip, category)
), alternatives AS (
    SELECT z.zip, category, p.id AS nearest_place_id,
        round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(p.lat - z.lat) / 2), 2)
            + cos(radians(p.lat)) * cos(radians(z.lat)) * pow(sin(radians(p.lng - z.lng) / 2), 2)))))::BIGINT
                AS distance_m
    FROM gaps JOIN zip_areas z USING (zip) JOIN located_places p USING (category)
    WHERE p.rating BETWEEN 4 AND 5 AND distance_m <= 25000
    QUALIFY row_number() OVER (PARTITION BY z.zip, category ORDER BY distance_m, p.id) = 1
)
SELECT market, zip, category, nearest_place_id, distance_m,
    (SELECT count(*) FROM home_listings h WHERE h.zip = gaps.zip AND mls_status = 'active') AS active_homes
FROM gaps LEFT JOIN alternatives USING (zip, category)
