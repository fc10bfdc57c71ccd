WITH compared AS (
    SELECT *, lag(request_id) OVER search AS previous_request_id, lag(urls) OVER search AS previous_urls
    FROM ingest_results
    WINDOW search AS (PARTITION BY zip, category ORDER BY fetched_at, request_id)
)
SELECT zip, category, request_id, previous_request_id,
    len([u FOR u IN urls IF NOT list_contains(previous_urls, u)]) AS entered,
    len([u FOR u IN previous_urls IF NOT list_contains(urls, u)]) AS dropped,
    len(list_intersect(urls, previous_urls)) AS stayed
FROM compared
WHERE previous_request_id IS NOT NULL
