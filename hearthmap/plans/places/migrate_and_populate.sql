WITH stored AS (
    SELECT market, category, 1 AS stored,
        (name || zip || category IS NOT NULL AND id > min(id) OVER (PARTITION BY name,
            zip, category))::INTEGER AS removed,
        0 AS added
    FROM backfilled_places
), added AS (
    SELECT market, category, 0, 0, 1
    FROM ingest_hits ANTI JOIN places USING (name, zip, category)
    WHERE rating >= 4
    QUALIFY name IS NULL OR row_number() OVER (PARTITION BY name, zip, category) = 1
)
SELECT market, category, sum(stored)::BIGINT AS stored, sum(removed)::BIGINT AS removed, sum(added)::BIGINT AS added,
    sum(stored - removed + added)::BIGINT AS place_count
FROM (SELECT * FROM stored UNION ALL SELECT * FROM added)
GROUP BY market, category
