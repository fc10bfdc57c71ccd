WITH asked AS (
    SELECT address_key, max(hit_count) AS most_hits, count(*) AS pages FROM geocoder_pages GROUP BY address_key
)
SELECT feed_id,
    CASE WHEN address_key IS NULL THEN 'no_address' WHEN most_hits > 0 THEN 'found' WHEN most_hits = 0 THEN 'no_hit'
        WHEN pages > 0 THEN 'failed' ELSE 'not_asked' END AS outcome,
    request_id, hit_count, lat, lng
FROM (SELECT DISTINCT feed_id, nullif(address_key, '') AS address_key FROM keyed_feed)
LEFT JOIN asked USING (address_key)
LEFT JOIN latest_geocodes USING (address_key)
