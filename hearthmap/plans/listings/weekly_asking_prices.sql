WITH feed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at)
    FROM keyed_feed JOIN zip_areas USING (zip)
    WHERE address_key <> '' AND price > 0
), mondays AS (
    SELECT unnest(generate_series(
        date_trunc('week', min(received_at)), max(received_at) + INTERVAL 28 DAY, INTERVAL 7 DAY)) AS as_of
    FROM feed
), on_offer AS (
    SELECT market, as_of, price
    FROM feed JOIN mondays ON received_at < as_of AND received_at >= as_of - INTERVAL 28 DAY
    QUALIFY row_number() OVER (PARTITION BY zip, address_key, as_of ORDER BY received_at DESC, feed_id DESC) = 1
)
SELECT market, as_of, count(*) AS homes, median(price::DOUBLE) AS median_price,
    count(*) FILTER (price >= 750000) AS featured_homes
FROM on_offer
GROUP BY ALL
