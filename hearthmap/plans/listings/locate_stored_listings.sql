WITH judged AS (
    SELECT l.*, g.lat AS hit_lat, g.lng AS hit_lng,
        CASE
            WHEN abs(l.lat) <= 90 AND abs(l.lng) <= 180 AND l.lat <> 0 AND l.lng <> 0 THEN 'kept'
            WHEN coalesce(l.address_key, '') = '' THEN 'no_address'
            WHEN g.request_id IS NULL THEN 'no_hit'
            WHEN abs(g.lat) <= 90 AND abs(g.lng) <= 180 AND g.lat <> 0 AND g.lng <> 0 THEN 'geocoded'
            ELSE 'unusable'
        END AS outcome
    FROM keyed_listings l LEFT JOIN latest_geocodes g ON g.address_key = l.address_key
)
SELECT listing_id, if(outcome = 'geocoded', hit_lat, j.lat) AS lat, if(outcome = 'geocoded', hit_lng, j.lng) AS lng,
    coalesce(nullif(j.neighborhood, ''), z.neighborhood, j.neighborhood) AS neighborhood,
    coalesce(nullif(j.city, ''), z.city, j.city) AS city, outcome
FROM judged j LEFT JOIN zip_areas z USING (zip)
