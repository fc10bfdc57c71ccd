SELECT z.market, listing_id, coalesce(nullif(address, ''), name, '') AS title, format('${:,}', price) AS price_text,
    concat_ws(' · ',
        nullif(beds, 0) || ' bd',
        CASE WHEN baths <> 0 AND NOT isnan(baths) THEN regexp_replace(baths::VARCHAR, '\.0$', '') || ' ba' END,
        format('{:,} sqft', nullif(sqft, 0))) AS facts,
    coalesce(nullif(redfin_url, ''), '#') AS link, coalesce(redfin_url <> '', false) AS show_link,
    coalesce(h.lat <> 0 AND h.lng <> 0 AND NOT isnan(h.lat) AND NOT isnan(h.lng), false) AS has_marker,
    CASE WHEN has_marker THEN h.lat END AS lat, CASE WHEN has_marker THEN h.lng END AS lng
FROM home_listings h JOIN zip_areas z USING (zip)
WHERE z.mapped AND price >= 750000 AND mls_status = 'active'
