SELECT request_id, pos, fetched_at, zip AS searched_zip, name, rating, url, phone, lat, lng, address1, city, state
FROM directory_hits
