SELECT p.id, p.zip AS stored_zip, z.zip AS nearest_zip, z.market AS nearest_market,
    round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(p.lat - z.lat) / 2), 2)
        + cos(radians(p.lat)) * cos(radians(z.lat)) * pow(sin(radians(p.lng - z.lng) / 2), 2)))))::BIGINT AS distance_m
FROM located_places p JOIN zip_areas z ON z.lat BETWEEN p.lat - 0.25 AND p.lat + 0.25
WHERE distance_m <= 25000
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY distance_m, z.zip) = 1 AND p.zip IS DISTINCT FROM z.zip
