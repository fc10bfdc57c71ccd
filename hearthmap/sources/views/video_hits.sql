-- One row per video on a good search page.
SELECT request_id, fetched_at, q, coalesce(page_token, '') AS token, pos::INTEGER AS pos,
    item ->> '$.id.videoId' AS video_id, item ->> '$.snippet.title' AS title,
    item ->> '$.snippet.channelTitle' AS channel, item ->> '$.snippet.publishedAt' AS published,
    coalesce(nullif(item ->> '$.snippet.thumbnails.medium.url', ''),
        item ->> '$.snippet.thumbnails.default.url') AS thumb
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos FROM video_searches)
