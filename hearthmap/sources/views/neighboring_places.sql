-- Each located place with those up to 200 metres away, itself included.
SELECT a.id AS a, b.id AS b,
    round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lng - b.lng) / 2), 2))))) AS distance_m
FROM located_places a JOIN located_places b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
WHERE distance_m <= 200
