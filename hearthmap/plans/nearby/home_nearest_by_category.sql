SELECT listing_id, category, id AS place_id, name AS place_name, distance_m
FROM (SELECT listing_id, category FROM located_listings, category_groups WHERE mls_status = 'active')
LEFT JOIN (SELECT * FROM places_near_homes WHERE is_amenity) USING (listing_id, category)
QUALIFY row_number() OVER (PARTITION BY listing_id, category ORDER BY distance_m, id) = 1
