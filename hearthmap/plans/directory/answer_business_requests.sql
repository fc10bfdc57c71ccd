WITH replies AS (
    SELECT *,
        CASE WHEN mode = 'invalid' THEN 400 WHEN status NOT BETWEEN 200 AND 299 THEN status
            WHEN ok THEN 200 ELSE 500 END AS reply_status,
        [e FOR e IN entries IF mode = 'lookup' OR e.rating >= rating_min] AS passed
    FROM directory_requests
)
SELECT request_id, mode, CASE mode WHEN 'area' THEN 50 WHEN 'lookup' THEN 1 END AS row_limit,
    categories, rating_min, reply_status,
    CASE WHEN reply_status = 200 THEN coalesce(len(entries), 0) END::INTEGER AS received,
    CASE WHEN reply_status = 200 THEN coalesce(len(passed), 0) END::INTEGER AS returned,
    CASE WHEN reply_status = 200 THEN passed[1].name END AS first_name
FROM replies
