-- Every directory request once, with whether it was answered well and the businesses of that answer.
SELECT * EXCLUDE (body), CASE WHEN ok THEN from_json(body, '{"businesses": [{
    "name": "VARCHAR", "url": "VARCHAR", "phone": "VARCHAR", "rating": "DOUBLE",
    "coordinates": {"latitude": "DOUBLE", "longitude": "DOUBLE"},
    "location": {"address1": "VARCHAR", "city": "VARCHAR", "state": "VARCHAR"}}]}').businesses END AS entries
FROM (
    SELECT DISTINCT *,
        CASE WHEN status BETWEEN 200 AND 299 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
    FROM business_pages
)
