-- One row per business on a good directory page.
SELECT request_id, pos::INTEGER AS pos, fetched_at, zip, categories, e.name, e.rating, e.url, e.phone,
    e.coordinates.latitude AS lat, e.coordinates.longitude AS lng,
    e.location.address1, e.location.city, e.location.state
FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) - 1 AS pos FROM directory_pages)
