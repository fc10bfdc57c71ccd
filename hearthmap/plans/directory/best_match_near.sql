WITH lookups AS (
    SELECT request_id, name, try_cast(lat AS DOUBLE) AS lat, try_cast(lng AS DOUBLE) AS lng
    FROM directory_requests
    WHERE mode = 'lookup'
), catalog AS (
    SELECT business_id, name, coordinates.latitude AS lat, coordinates.longitude AS lng FROM businesses
), best AS (
    SELECT r.request_id, b.business_id, b.name AS business_name,
        round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.lat - r.lat) / 2), 2)
            + cos(radians(b.lat)) * cos(radians(r.lat)) * pow(sin(radians(b.lng - r.lng) / 2), 2)))))::BIGINT
                AS distance_m
    FROM lookups r JOIN catalog b ON b.lat BETWEEN r.lat - 0.05 AND r.lat + 0.05
    WHERE abs(r.lat) <= 90 AND abs(r.lng) <= 180 AND r.lat <> 0 AND r.lng <> 0
        AND abs(b.lat) <= 90 AND abs(b.lng) <= 180 AND b.lat <> 0 AND b.lng <> 0
        AND contains(lower(b.name), lower(r.name)) AND distance_m <= 5000
    QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY distance_m, b.business_id) = 1
)
SELECT request_id, business_id, business_name, distance_m FROM lookups LEFT JOIN best USING (request_id)
