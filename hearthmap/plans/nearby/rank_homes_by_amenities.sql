WITH closest AS (
    SELECT listing_id, category, min(distance_m) AS distance_m
    FROM places_near_homes
    WHERE is_amenity AND distance_m <= 1000
    GROUP BY ALL
), scored AS (
    SELECT market, listing_id, price, coalesce(sum(1000 - distance_m), 0)::BIGINT AS score,
        count(distance_m)::INTEGER AS categories_near
    FROM located_listings JOIN zip_areas USING (zip) LEFT JOIN closest USING (listing_id)
    WHERE mapped AND mls_status = 'active' AND price >= 750000
    GROUP BY ALL
)
SELECT market, row_number() OVER (PARTITION BY market ORDER BY score DESC, price, listing_id)::INTEGER AS rank,
    listing_id, price, score, categories_near
FROM scored
QUALIFY rank <= 10
