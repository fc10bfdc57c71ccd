SELECT market, rank::INTEGER AS rank, video_id, score, title, coalesce(nullif(thumb_medium, ''), thumb_default) AS thumb
FROM markets JOIN video_rankings ON q = video_query JOIN video_catalog USING (video_id)
WHERE rank <= video_limit
