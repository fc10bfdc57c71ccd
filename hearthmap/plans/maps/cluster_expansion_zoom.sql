WITH spread AS (
    SELECT c.market, c.zoom, c.cell_x, c.cell_y, count(*) AS point_count, deeper.zoom AS deeper_zoom,
        count(DISTINCT (deeper.cell_x, deeper.cell_y)) AS cells
    FROM place_cells c JOIN place_cells deeper ON deeper.id = c.id AND deeper.zoom >= c.zoom
    GROUP BY ALL
)
SELECT market, zoom, cell_x, cell_y, point_count,
    coalesce(min(deeper_zoom) FILTER (cells > 1), 16) AS expansion_zoom,
    coalesce(arg_min(cells, deeper_zoom) FILTER (cells > 1), point_count) AS child_count
FROM spread
WHERE point_count > 1
GROUP BY market, zoom, cell_x, cell_y, point_count
