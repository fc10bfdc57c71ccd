WITH best AS (
    SELECT *, row_number() OVER (PARTITION BY zip, category ORDER BY rating DESC, business_id) AS rank
    FROM catalog_matches
    WHERE qualifies
    QUALIFY rank <= 50
)
SELECT business_id, market, zip, category, name, coordinates.latitude AS lat, coordinates.longitude AS lng,
    rating, url AS yelp_url,
    'https://ride.example/?destination=' || url_encode(concat(location.address1, ' ', location.city))
        .replace('%21', '!').replace('%27', '''').replace('%28', '(').replace('%29', ')').replace('%2A', '*')
            AS waymo_url,
    coalesce(phone, '') AS phone,
    concat_ws(', ', nullif(location.address1, ''), nullif(location.city, ''), nullif(location.state, '')) AS address
FROM best ANTI JOIN places USING (name, zip, category)
QUALIFY name IS NULL OR row_number() OVER (PARTITION BY name, zip, category ORDER BY rank) = 1
