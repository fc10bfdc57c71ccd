SELECT zoom::INTEGER AS zoom,
    greatest(0, least(pow(2, zoom) - 1, floor(x * pow(2, zoom))))::BIGINT AS tile_x,
    greatest(0, least(pow(2, zoom) - 1, floor(y * pow(2, zoom))))::BIGINT AS tile_y,
    count(*) AS feature_count, min(id) AS min_id, min(lng) AS west, min(lat) AS south,
    max(lng) AS east, max(lat) AS north
FROM located_places, range(11, 15) zooms(zoom)
GROUP BY ALL
