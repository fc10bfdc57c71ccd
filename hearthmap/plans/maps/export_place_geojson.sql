SELECT market, id, CASE WHEN x IS NOT NULL THEN lng END AS lng, CASE WHEN x IS NOT NULL THEN lat END AS lat, name,
    coalesce(nullif(category, ''), 'Other') AS category, coalesce(chain, '') AS chain,
    CASE WHEN NOT isnan(rating) THEN rating END AS rating, address,
    coalesce(yelp_url, '') AS yelp_url, coalesce(waymo_url, '') AS waymo_url,
    coalesce(nullif(redfin_url, ''), 'https://homes.example/zipcode/' || zip) AS redfin_url, zip, color, is_key
FROM market_places
