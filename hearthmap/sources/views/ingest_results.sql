-- The good pages of ingest searches, each with the urls of its well-rated businesses.
SELECT market, zip, category, request_id, fetched_at,
    coalesce(list_distinct([e.url FOR e IN entries IF e.rating >= 4 AND e.url <> '']), []) AS urls
FROM directory_pages JOIN ingest_searches USING (zip, categories)
WHERE ok
