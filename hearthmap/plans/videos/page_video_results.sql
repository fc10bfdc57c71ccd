WITH requests AS (
    SELECT DISTINCT request_id, q,
        try_cast(regexp_extract(coalesce(max_results, '6'), '^[0-9]+$') AS HUGEINT) AS size,
        try_cast(regexp_extract(coalesce(nullif(page_token, ''), '0'), '^[0-9]+$') AS HUGEINT) AS skipped
    FROM video_pages
)
SELECT request_id, rank, video_id, score,
    CASE WHEN ranked > skipped + size THEN (skipped + size)::VARCHAR END AS next_page_token
FROM requests JOIN video_rankings USING (q)
WHERE size BETWEEN 1 AND 50 AND rank BETWEEN skipped + 1 AND skipped + size
