SELECT z.market, count(*) AS place_count,
    count(*) FILTER (coalesce(trim(p.name, ' '), '') = '') AS no_name,
    count(*) FILTER (l.id IS NULL) AS not_located,
    count(*) FILTER (l.id IS NOT NULL AND z.zip IS NOT NULL
        AND round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(l.lat - z.lat) / 2), 2)
            + cos(radians(l.lat)) * cos(radians(z.lat)) * pow(sin(radians(l.lng - z.lng) / 2), 2))))) > 50000)
                AS far_from_zip,
    count(*) FILTER (isnan(p.rating) OR p.rating < 0 OR p.rating > 5) AS bad_rating,
    count(*) FILTER (g.category IS NULL) AS unknown_category,
    count(*) FILTER (coalesce(p.yelp_url, '') = '') AS no_link,
    count(*) FILTER (z.zip IS NOT NULL AND p.market IS DISTINCT FROM z.market) AS wrong_market
FROM places p
LEFT JOIN located_places l ON l.id = p.id
LEFT JOIN zip_areas z ON z.zip = p.zip
LEFT JOIN category_groups g ON g.category = p.category
GROUP BY z.market
