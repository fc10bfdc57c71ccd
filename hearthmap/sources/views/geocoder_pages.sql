-- Every geocoder request once, with its hits (null if it failed) and the best hit's point.
SELECT request_id, fetched_at, lower(trim(regexp_replace(q, ' +', ' ', 'g'), ' ')) AS address_key,
    json_extract(answer, '$[*]') AS hits, json_array_length(answer)::INTEGER AS hit_count,
    try_cast(regexp_extract(answer ->> '$[0].lat', '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE) AS lat,
    try_cast(regexp_extract(answer ->> '$[0].lon', '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE) AS lng
FROM (
    SELECT DISTINCT *,
        if(status BETWEEN 200 AND 299 AND json_valid(body) AND regexp_matches(body, '^\s*\['), body, NULL) AS answer
    FROM geocode_pages
)
