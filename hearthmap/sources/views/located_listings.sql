-- The stored listings with usable coordinates.
SELECT * FROM home_listings WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND lat <> 0 AND lng <> 0
