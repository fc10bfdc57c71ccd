WITH RECURSIVE latest AS MATERIALIZED (
    SELECT q, coalesce(page_token, '') AS token, next_page_token, request_id
    FROM video_searches
    WHERE ok AND q <> ''
    QUALIFY row_number() OVER (PARTITION BY q, token ORDER BY fetched_at DESC, request_id DESC) = 1
), walked AS (
    SELECT q, request_id, next_page_token, 1 AS page_no, [token] AS visited FROM latest WHERE token = ''
    UNION ALL
    SELECT l.q, l.request_id, l.next_page_token, page_no + 1, list_append(visited, l.token)
    FROM walked w JOIN latest l ON l.q = w.q AND l.token = w.next_page_token
    WHERE NOT list_contains(visited, l.token)
), shown AS (
    SELECT q, video_id, page_no, pos
    FROM walked JOIN video_hits USING (q, request_id)
    WHERE video_id <> ''
    QUALIFY row_number() OVER (PARTITION BY q, video_id ORDER BY page_no, pos) = 1
)
SELECT q, row_number() OVER (PARTITION BY q ORDER BY page_no, pos)::INTEGER AS rank, video_id, page_no FROM shown
