WITH offers AS (
    SELECT * FROM keyed_feed
    WHERE zip IS NOT NULL AND address_key <> '' AND price > 0
    QUALIFY row_number() OVER (PARTITION BY zip, address_key ORDER BY received_at DESC, feed_id DESC) = 1
)
SELECT s.listing_id, zip, coalesce(s.address, f.address) AS address, coalesce(f.price, s.price) AS price,
    coalesce(f.beds, s.beds) AS beds, coalesce(f.baths, s.baths) AS baths, coalesce(f.sqft, s.sqft) AS sqft,
    CASE WHEN f.feed_id IS NULL THEN s.mls_status ELSE 'active' END AS mls_status,
    CASE
        WHEN f.feed_id IS NULL THEN 'kept'
        WHEN s.listing_id IS NULL THEN 'inserted'
        WHEN f.price = s.price AND s.mls_status = 'active' AND (f.beds IS NULL OR f.beds = s.beds)
            AND (f.baths IS NULL OR f.baths = s.baths) AND (f.sqft IS NULL OR f.sqft = s.sqft) THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM keyed_listings s FULL JOIN offers f USING (zip, address_key)
