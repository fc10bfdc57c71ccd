SELECT DISTINCT feed_id, zip, g.lat, g.lng,
    CASE WHEN abs(g.lat) <= 90 AND abs(g.lng) <= 180 AND g.lat <> 0 AND g.lng <> 0 THEN
        round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(g.lat - z.lat) / 2), 2)
            + cos(radians(g.lat)) * cos(radians(z.lat)) * pow(sin(radians(g.lng - z.lng) / 2), 2)))))::BIGINT
    END AS distance_m,
    CASE WHEN distance_m IS NULL THEN 'unusable' WHEN distance_m > 50000 THEN 'far' END AS problem
FROM keyed_feed JOIN zip_areas z USING (zip) JOIN latest_geocodes g USING (address_key)
WHERE problem IS NOT NULL
