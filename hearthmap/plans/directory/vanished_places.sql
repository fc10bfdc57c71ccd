WITH recent AS (
    SELECT zip, category, request_id, len(entries) AS size
    FROM directory_pages JOIN ingest_searches USING (zip, categories)
    WHERE entries IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zip, category ORDER BY fetched_at DESC, request_id DESC) <= 2
), conclusive AS (
    SELECT zip, category FROM recent GROUP BY ALL HAVING count(*) = 2 AND max(size) < 50
), seen AS (
    SELECT name, zip, category, max(fetched_at) AS last_seen, count(size) > 0 AS is_recent
    FROM ingest_hits LEFT JOIN recent USING (zip, category, request_id)
    GROUP BY ALL
)
SELECT id, name, zip, category, last_seen
FROM places JOIN conclusive USING (zip, category) LEFT JOIN seen USING (name, zip, category)
WHERE name IS NOT NULL AND is_recent IS NOT true
