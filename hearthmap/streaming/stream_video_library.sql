SELECT video_id, title, channel, thumb, min(fetched_at) OVER video AS first_seen,
    max(fetched_at) OVER video AS last_seen,
    count(*) OVER video AS sightings, count(DISTINCT q) OVER video AS queries
FROM video_hits
WHERE q <> '' AND video_id <> ''
WINDOW video AS (PARTITION BY video_id)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, request_id DESC, pos) = 1
