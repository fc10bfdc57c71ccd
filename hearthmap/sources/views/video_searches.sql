-- Every video search once, with whether it was answered well and the contents of that answer.
SELECT * EXCLUDE (body, answer), answer IS NOT NULL AS ok,
    answer ->> '$.nextPageToken' AS next_page_token, json_extract(answer, '$.items[*]') AS items
FROM (
    SELECT DISTINCT *,
        CASE WHEN status BETWEEN 200 AND 299 AND json_valid(body)
            AND regexp_matches(body, '^\s*\{') THEN body END AS answer
    FROM video_pages
)
