-- Each home for sale with the places up to five kilometres away.
SELECT h.listing_id, p.id, p.name, p.chain, p.category, p.rating, p.lat, p.lng,
    p.rating BETWEEN 4 AND 5 AND p.category IN (SELECT category FROM category_groups) AS is_amenity,
    round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(p.lat - h.lat) / 2), 2)
        + cos(radians(p.lat)) * cos(radians(h.lat)) * pow(sin(radians(p.lng - h.lng) / 2), 2)))))::BIGINT AS distance_m
FROM located_listings h JOIN located_places p ON p.lat BETWEEN h.lat - 0.05 AND h.lat + 0.05
WHERE h.mls_status = 'active' AND distance_m <= 5000
