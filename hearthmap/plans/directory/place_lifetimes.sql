-- Every place ever held, without the ids of new ones. Each name is followed through every page of its search.
WITH pages AS (
    SELECT zip, category, request_id, entries
    FROM directory_pages JOIN ingest_searches USING (zip, categories)
    WHERE entries IS NOT NULL),
names AS (SELECT name, zip, category FROM places UNION SELECT name, zip, category FROM ingest_hits),
looks AS (
    SELECT name, zip, category, request_id,
        len(entries) < 50 AND len(list_filter(entries, lambda e: e.name = name)) = 0 AS missed,
        list_filter(entries, lambda e: e.name = name AND e.rating >= 4)[1].rating AS good_rating
    FROM names JOIN pages USING (zip, category)
    WHERE name IS NOT NULL),
ends AS (
    SELECT *, missed AND lag(missed, 1, false) OVER (PARTITION BY name, zip, category ORDER BY request_id) AS retires
    FROM looks),
lives AS (
    SELECT name, zip, category, life, max(request_id) FILTER (retires) AS retired_by,
        min(request_id) FILTER (good_rating IS NOT NULL) AS added_by, arg_min(good_rating, request_id) AS first_rating
    FROM (
        SELECT *, sum(retires::INT) OVER (PARTITION BY name, zip, category ORDER BY request_id) - retires::INT AS life
        FROM ends)
    GROUP BY ALL)
SELECT id AS stored_id, name, zip, category, rating, NULL::BIGINT AS added_by, retired_by
FROM places LEFT JOIN (FROM lives WHERE life = 0) USING (name, zip, category)
UNION ALL
SELECT NULL, name, zip, category, first_rating, added_by, retired_by
FROM lives ANTI JOIN (SELECT *, 0 AS life FROM places) USING (name, zip, category, life)
WHERE added_by IS NOT NULL
