WITH amenities AS (
    SELECT listing_id, name, category, lat, lng, distance_m, max(rating) AS rating
    FROM places_near_homes
    WHERE is_amenity AND distance_m <= 1000
    GROUP BY ALL
)
SELECT listing_id, category, count(*) FILTER (distance_m <= 500) AS within_500m, count(distance_m) AS within_1000m,
    max(rating) AS best_rating
FROM (SELECT listing_id, category FROM located_listings, category_groups WHERE mls_status = 'active')
LEFT JOIN amenities USING (listing_id, category)
GROUP BY ALL
