-- The grid cell of each market's located places at every cluster zoom.
SELECT p.*, zoom::INTEGER AS zoom,
    floor(x * 512 * pow(2, zoom) / 50)::BIGINT AS cell_x, floor(y * 512 * pow(2, zoom) / 50)::BIGINT AS cell_y
FROM market_places p, range(16) zooms(zoom)
WHERE x IS NOT NULL
