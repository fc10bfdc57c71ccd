SELECT market, zoom, cell_x, cell_y, count(*) AS point_count, count(*) FILTER (is_key) AS key_count,
    avg(lat) AS lat, avg(lng) AS lng
FROM place_cells
WHERE zoom = least(opening_zoom, 15)
GROUP BY ALL
