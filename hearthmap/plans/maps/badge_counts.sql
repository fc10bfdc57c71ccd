SELECT market, category_filter, count(*) FILTER (is_loaded) AS loaded,
    count(*) FILTER (is_loaded AND category_filter IN ('all', category)) AS shown,
    count(*) FILTER (NOT is_loaded AND category_filter IN ('all', category)) AS hidden,
    shown || ' businesses' AS badge, loaded || ' places' AS header
FROM (SELECT market, category_filter FROM markets,
    (SELECT 'all' AS category_filter UNION SELECT category FROM category_groups))
LEFT JOIN market_places USING (market)
GROUP BY market, category_filter
