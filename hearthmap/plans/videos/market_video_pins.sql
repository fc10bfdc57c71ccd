WITH latest AS (
    SELECT request_id, [item ->> '$.id.videoId' FOR item IN items] AS ids
    FROM video_searches
    WHERE ok AND coalesce(page_token, '') = ''
    QUALIFY row_number() OVER (PARTITION BY q ORDER BY fetched_at DESC, request_id DESC) = 1
)
SELECT market, pos, video_id, title, thumb,
    CASE WHEN pos < len(slots) THEN slots[pos + 1].lng ELSE center_lng END AS lng,
    CASE WHEN pos < len(slots) THEN slots[pos + 1].lat ELSE center_lat END AS lat,
    'https://video.example/embed/' || video_id || '?autoplay=1&rel=0&modestbranding=1' AS embed_url,
    ids[(pos + len(ids) - 1) % len(ids) + 1] AS prev_video_id, ids[(pos + 1) % len(ids) + 1] AS next_video_id,
    (pos + 1) || ' / ' || len(ids) AS counter
FROM latest JOIN video_hits USING (request_id) JOIN markets ON video_query = q
