WITH pairs AS (
    SELECT h.listing_id, s.listing_id AS comparable_id, s.price / s.sqft * h.sqft AS implied_price,
        round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(s.lat - h.lat) / 2), 2)
            + cos(radians(s.lat)) * cos(radians(h.lat)) * pow(sin(radians(s.lng - h.lng) / 2), 2)))))::BIGINT
                AS distance_m
    FROM located_listings h JOIN located_listings s ON s.lat BETWEEN h.lat - 0.02 AND h.lat + 0.02
    WHERE h.mls_status = 'active' AND h.price > 0 AND h.sqft > 0 AND s.mls_status = 'sold'
        AND s.price > 0 AND s.sqft > 0
        AND 5 * abs(s.sqft::BIGINT - h.sqft) <= h.sqft AND distance_m <= 2000
)
SELECT listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY distance_m, comparable_id)::INTEGER AS rank,
    comparable_id, distance_m, implied_price
FROM pairs
QUALIFY rank <= 5
