-- The rows that an ingest of the saved responses adds to places.
SELECT request_id, pos, market, zip, category, name, lat, lng, rating, url AS yelp_url,
    'https://ride.example/?destination=' || url_encode(concat(address1, ' ', city))
        .replace('%21', '!').replace('%27', '''').replace('%28', '(').replace('%29', ')').replace('%2A', '*')
            AS waymo_url,
    coalesce(phone, '') AS phone,
    concat_ws(', ', nullif(address1, ''), nullif(city, ''), nullif(state, '')) AS address
FROM ingest_hits ANTI JOIN places USING (name, zip, category)
WHERE rating >= 4
QUALIFY name IS NULL OR row_number() OVER (PARTITION BY name, zip, category ORDER BY request_id, pos) = 1
