WITH sighted AS (
    SELECT name, zip, category, rating AS latest
    FROM ingest_hits
    WHERE name IS NOT NULL AND rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, zip, category ORDER BY fetched_at DESC, request_id DESC, pos) = 1
), stored AS (
    SELECT id, name, zip, category, CASE WHEN NOT isnan(rating) THEN rating END AS old_rating FROM places
)
SELECT id, name, zip, category, old_rating, coalesce(latest, old_rating) AS rating,
    CASE WHEN id IS NULL THEN 'inserted' WHEN latest IS NULL THEN 'unseen'
        WHEN latest = old_rating THEN 'unchanged' ELSE 'updated' END AS action
FROM stored FULL JOIN sighted USING (name, zip, category)
WHERE id IS NOT NULL OR latest >= 4
