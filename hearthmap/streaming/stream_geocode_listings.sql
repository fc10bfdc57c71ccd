SELECT feed_id, CASE WHEN request_id IS NULL THEN 'timed_out' ELSE 'geocoded' END AS outcome, request_id,
    (epoch_us(fetched_at) - epoch_us(received_at)) // 1000000 AS wait_seconds, lat, lng
FROM keyed_feed f
LEFT JOIN geocoder_pages g
    ON g.address_key = f.address_key AND hit_count > 0 AND fetched_at BETWEEN received_at
        AND received_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY fetched_at, request_id) = 1
