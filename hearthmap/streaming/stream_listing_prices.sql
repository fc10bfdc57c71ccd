WITH offers AS (
    SELECT *, lag(price) OVER (PARTITION BY zip, address_key ORDER BY received_at, feed_id) - price AS cut
    FROM (SELECT DISTINCT * FROM keyed_feed)
    WHERE zip IS NOT NULL AND address_key <> '' AND price > 0
)
SELECT zip, address_key, count(*) AS versions,
    first(price ORDER BY received_at, feed_id) AS first_price,
    last(price ORDER BY received_at, feed_id) AS current_price,
    max(received_at) AS updated_at, count(*) FILTER (cut > 0) AS price_cuts, greatest(max(cut), 0) AS largest_cut
FROM offers
GROUP BY ALL
