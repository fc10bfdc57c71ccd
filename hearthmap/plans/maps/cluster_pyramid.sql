SELECT market, zoom, cell_x, cell_y, count(*) AS point_count, min(id) AS node_id, avg(lat) AS lat, avg(lng) AS lng,
    CASE WHEN point_count >= 10000 THEN (point_count + 500) // 1000 || 'k'
        WHEN point_count >= 1000 THEN replace(((point_count + 50) // 100 / 10) || 'k', '.0k', 'k')
        WHEN point_count > 1 THEN point_count::VARCHAR END AS label
FROM place_cells
GROUP BY market, zoom, cell_x, cell_y
