-- The latest page with a hit for each address.
SELECT * FROM geocoder_pages
WHERE hit_count > 0
QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY fetched_at DESC, request_id DESC) = 1
