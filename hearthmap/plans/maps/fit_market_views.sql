WITH centers AS (
    SELECT *, center_lng / 360 + 0.5 AS cx, 512 * pow(2, zoom) AS pixels,
        0.5 - ln(tan(pi() / 4 + radians(greatest(-85.051129, least(85.051129, center_lat))) / 2)) / (2 * pi()) AS cy
    FROM markets),
points AS (
    SELECT z.market, CASE WHEN x > cx + 0.5 THEN x - 1 WHEN x < cx - 0.5 THEN x + 1 ELSE x END AS wx, y,
        abs(wx - cx) * pixels > 640 OR abs(y - cy) * pixels > 360 AS is_outside
    FROM located_places p JOIN zip_areas z ON z.zip = p.zip AND z.mapped JOIN centers c ON c.market = z.market
    WHERE round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(p.lat - z.lat) / 2), 2)
        + cos(radians(p.lat)) * cos(radians(z.lat)) * pow(sin(radians(p.lng - z.lng) / 2), 2))))) <= 50000),
fitted AS (
    SELECT market, count(*) AS n, count(*) FILTER (is_outside) AS outside, (min(wx) + max(wx)) / 2 AS mx,
        degrees(2 * atan(exp((0.5 - (min(y) + max(y)) / 2) * 2 * pi()))) - 90 AS lat,
        least(15, log2(1280 / 512 / nullif(max(wx) - min(wx), 0)), log2(720 / 512 / nullif(max(y) - min(y), 0))) AS fit
    FROM points
    GROUP BY market)
SELECT market, coalesce(n, 0) AS place_count, coalesce(lat, center_lat) AS center_lat,
    coalesce((mx - floor(mx)) * 360 - 180, center_lng) AS center_lng, coalesce(fit, zoom) AS zoom,
    coalesce(outside, 0) AS off_screen
FROM markets LEFT JOIN fitted USING (market)
