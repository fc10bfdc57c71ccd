WITH stored AS (
    SELECT *, trim(split_part(zip, '-', 1), ' ') AS bare
    FROM (
        SELECT 'places' AS source, id, zip, lat, lng FROM places
        UNION ALL SELECT 'home_listings', listing_id, zip, lat, lng FROM home_listings)),
zipped AS (
    SELECT source, id, coalesce(own.zip, meant.zip, s.zip) AS zip, s.lat, s.lng,
        CASE WHEN own.zip IS NOT NULL THEN 'kept' WHEN meant.zip IS NOT NULL THEN 'repaired' ELSE 'unknown' END
            AS zip_action
    FROM stored s
    LEFT JOIN zip_areas own ON own.zip = s.zip
    LEFT JOIN zip_areas meant ON meant.zip = repeat('0', 5 - length(bare)) || bare AND s.zip IS NOT NULL),
readings AS (
    SELECT source, id, zip, unnest([1, 2, 3, 4]) AS turn, unnest(['kept', 'swapped', 'lng_sign', 'lat_sign']) AS action,
        unnest([lat, lng, lat, -lat]) AS a, unnest([lng, lat, -lng, lng]) AS b
    FROM zipped
    WHERE isfinite(lat) AND isfinite(lng)),
chosen AS (
    SELECT source, id, action, a, b
    FROM readings JOIN zip_areas z USING (zip)
    WHERE abs(a) <= 90 AND abs(b) <= 180 AND a <> 0 AND b <> 0
        AND round(2 * 6371000 * asin(sqrt(least(1, abs(pow(sin(radians(a - z.lat) / 2), 2)
            + cos(radians(a)) * cos(radians(z.lat)) * pow(sin(radians(b - z.lng) / 2), 2)))))) <= 50000
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY turn) = 1)
SELECT source, id, zip, coalesce(a, lat) AS lat, coalesce(b, lng) AS lng, zip_action,
    coalesce(action, CASE WHEN zip_action = 'unknown' THEN 'unchecked' ELSE 'unrepaired' END) AS point_action
FROM zipped LEFT JOIN chosen USING (source, id)
