SELECT market, row_number() OVER (PARTITION BY market ORDER BY count(*) DESC, channel)::INTEGER AS rank, channel,
    count(*) AS appearances, count(DISTINCT video_id) AS videos,
    count(*) / sum(count(*)) OVER (PARTITION BY market) AS pin_share
FROM video_hits JOIN markets ON video_query = q
WHERE token = '' AND video_id <> '' AND channel <> ''
GROUP BY market, channel
QUALIFY rank <= 5
