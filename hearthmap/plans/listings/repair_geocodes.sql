WITH hits AS (
    SELECT address_key, request_id, hit_rank::INTEGER AS hit_rank,
        try_cast(regexp_extract(hit ->> '$.lat', '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE) AS lat,
        try_cast(regexp_extract(hit ->> '$.lon', '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE) AS lng
    FROM (SELECT *, unnest(hits) AS hit, generate_subscripts(hits, 1) - 1 AS hit_rank FROM latest_geocodes)
)
SELECT feed_id, zip, request_id, hit_rank, h.lat, h.lng,
    round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(h.lat - z.lat) / 2), 2)
        + cos(radians(h.lat)) * cos(radians(z.lat)) * pow(sin(radians(h.lng - z.lng) / 2), 2)))))::BIGINT AS distance_m
FROM keyed_feed JOIN zip_areas z USING (zip) JOIN hits h USING (address_key)
WHERE abs(h.lat) <= 90 AND abs(h.lng) <= 180 AND h.lat <> 0 AND h.lng <> 0 AND distance_m <= 50000
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY hit_rank) = 1 AND hit_rank > 0
