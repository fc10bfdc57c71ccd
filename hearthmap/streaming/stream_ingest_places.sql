SELECT name, zip, category, market, request_id, lat, lng, rating, url AS yelp_url, coalesce(phone, '') AS phone,
    concat_ws(', ', nullif(address1, ''), nullif(city, ''), nullif(state, '')) AS address
FROM ingest_hits ANTI JOIN places USING (name, zip, category)
WHERE rating >= 4 AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name, zip, category ORDER BY request_id, pos) = 1
