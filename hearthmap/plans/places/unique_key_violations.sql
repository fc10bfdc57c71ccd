SELECT name, zip, category, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM places
WHERE name IS NOT NULL AND zip IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
