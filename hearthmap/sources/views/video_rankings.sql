-- The full ranking of the catalog for every query that a market or a logged search asks.
SELECT q, video_id, count(DISTINCT word)::INTEGER AS score,
    row_number() OVER (PARTITION BY q ORDER BY score DESC, lang IS DISTINCT FROM 'en', video_id) AS rank,
    count(*) OVER (PARTITION BY q) AS ranked
FROM (
    SELECT q, lower(unnest(regexp_extract_all(q, '[\p{L}\p{Nd}]+'))) AS word
    FROM (SELECT q FROM video_pages UNION SELECT video_query FROM markets)
)
JOIN (SELECT video_id, lang, unnest(words) AS word FROM titled_videos) USING (word)
GROUP BY q, video_id, lang
