WITH added AS (
    SELECT market FROM ingest_hits ANTI JOIN places USING (name, zip, category)
    WHERE rating >= 4
    QUALIFY name IS NULL OR row_number() OVER (PARTITION BY name, zip, category) = 1
), incoming AS (
    SELECT z.market, f.price, g.request_id
    FROM keyed_feed f JOIN zip_areas z ON z.zip = f.zip AND z.mapped LEFT JOIN latest_geocodes g USING (address_key)
), for_sale AS (
    SELECT z.market, l.price FROM home_listings l JOIN zip_areas z ON z.zip = l.zip AND z.mapped
    WHERE l.mls_status = 'active'
), latest AS (
    SELECT q, len(items) AS videos FROM video_searches
    WHERE ok AND coalesce(page_token, '') = ''
    QUALIFY row_number() OVER (PARTITION BY q ORDER BY fetched_at DESC, request_id DESC) = 1
)
SELECT m.market,
    (SELECT count(*) FROM added a WHERE a.market = m.market) AS added_places,
    (SELECT count(*) FROM (FROM added UNION ALL SELECT market FROM market_places) p WHERE p.market = m.market)
        AS place_count,
    s.market IS NULL AS refreshed,
    CASE WHEN s.market IS NULL THEN (SELECT count(*) FROM incoming i WHERE i.market = m.market AND price >= 750000)
        ELSE (SELECT count(*) FROM for_sale l WHERE l.market = m.market AND price >= 750000) END AS home_count,
    coalesce(videos, 0) AS video_count
FROM markets m
LEFT JOIN (SELECT DISTINCT market FROM incoming WHERE request_id IS NULL) s ON s.market = m.market
LEFT JOIN latest ON q = video_query
