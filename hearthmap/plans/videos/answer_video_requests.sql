WITH replies AS (
    SELECT *, CASE WHEN coalesce(q, '') = '' THEN 400 WHEN status NOT BETWEEN 200 AND 299 THEN status
        WHEN ok THEN 200 ELSE 500 END AS reply_status
    FROM video_searches
)
SELECT r.request_id, coalesce(pos, -1) AS pos, reply_status, coalesce(max_results, '6') AS max_results,
    nullif(page_token, '') AS page_token, video_id, title, channel, thumb, published,
    CASE WHEN reply_status = 200 THEN next_page_token END AS next_page_token
FROM replies r LEFT JOIN video_hits h ON h.request_id = r.request_id AND reply_status = 200
