WITH stored AS (
    SELECT * FROM keyed_listings QUALIFY row_number() OVER (PARTITION BY zip, address_key ORDER BY listing_id DESC) = 1
), incoming AS (
    SELECT * FROM keyed_feed
    QUALIFY row_number() OVER (PARTITION BY zip, address_key ORDER BY received_at DESC, feed_id DESC) = 1
)
SELECT z.market, zip, address_key, s.mls_status AS old_status, s.price AS old_price, f.price AS new_price,
    CASE WHEN s.listing_id IS NULL THEN 'new' WHEN f.feed_id IS NULL THEN 'removed'
        WHEN s.mls_status IS DISTINCT FROM 'active' THEN 'reactivated'
        WHEN s.price IS DISTINCT FROM f.price THEN 'repriced' ELSE 'unchanged' END AS change_type
FROM stored s FULL JOIN incoming f USING (zip, address_key) JOIN zip_areas z USING (zip)
WHERE z.mapped AND address_key <> ''
