WITH wanted AS (
    SELECT market, listing_id, unnest(key_chains) AS chain
    FROM home_listings JOIN zip_areas USING (zip) JOIN markets USING (market)
    WHERE mapped AND price >= 750000
)
SELECT market, listing_id, w.chain, p.id AS place_id, distance_m
FROM wanted w JOIN places_near_homes p USING (listing_id)
WHERE w.chain IN (p.chain, p.name)
QUALIFY row_number() OVER (PARTITION BY listing_id, w.chain ORDER BY distance_m, p.id) = 1
