-- The places in mapped zips under their zip's market. Only located ones have x and y.
SELECT p.* REPLACE (z.market AS market), l.x, l.y, floor(m.zoom)::INTEGER AS opening_zoom,
    coalesce(g.color, '#00CED1') AS color,
    coalesce(list_contains(m.key_chains, p.chain) OR list_contains(m.key_chains, p.name), false) AS is_key,
    row_number() OVER (PARTITION BY z.market ORDER BY p.id) <= 500 AS is_loaded
FROM places p
JOIN zip_areas z ON z.zip = p.zip AND z.mapped
JOIN markets m ON m.market = z.market
LEFT JOIN category_groups g ON g.category = p.category
LEFT JOIN located_places l ON l.id = p.id
