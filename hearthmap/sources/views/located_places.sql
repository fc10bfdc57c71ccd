-- The places with usable coordinates, and their position on the unit map.
SELECT *, lng / 360 + 0.5 AS x,
    0.5 - ln(tan(pi() / 4 + radians(greatest(-85.051129, least(85.051129, lat))) / 2)) / (2 * pi()) AS y
FROM places
WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND lat <> 0 AND lng <> 0
