WITH nodes AS (
    SELECT market, min(id) AS node_id, count(*) AS point_count, avg(lat) AS lat, avg(lng) AS lng
    FROM market_places
    WHERE is_loaded AND x IS NOT NULL
    GROUP BY market, floor(x * 512 * pow(2, opening_zoom) / 50), floor(y * 512 * pow(2, opening_zoom) / 50),
        CASE WHEN opening_zoom > 15 THEN id END
)
SELECT n.market, node_id, CASE WHEN point_count > 1 THEN 'cluster' ELSE 'point' END AS kind, point_count, n.lat, n.lng,
    CASE WHEN point_count >= 20 THEN 40 WHEN point_count >= 8 THEN 30 WHEN point_count > 1 THEN 20
        WHEN is_key THEN 11 ELSE 8 END AS radius,
    CASE WHEN point_count > 1 THEN 2 WHEN is_key THEN 3 ELSE 1.5 END::DOUBLE AS stroke,
    CASE WHEN point_count >= 20 THEN '#007B7D' WHEN point_count >= 8 THEN '#00A8AA' WHEN point_count > 1 THEN '#00CED1'
        ELSE p.color END AS color,
    CASE WHEN point_count > 1 THEN point_count::VARCHAR WHEN is_key THEN name END AS label
FROM nodes n JOIN market_places p ON p.id = node_id
