SELECT min(id) AS id, name, zip, category,
    first(yelp_url ORDER BY coalesce(yelp_url, '') = '', id) AS yelp_url,
    first(phone ORDER BY coalesce(phone, '') = '', id) AS phone,
    first(address ORDER BY coalesce(address, '') = '', id) AS address,
    count(*) AS merged_rows
FROM places
GROUP BY name, zip, category, CASE WHEN name || zip || category IS NULL THEN id END
