WITH names AS (
    SELECT zip, key, list_distinct([substring(key, i, 3) FOR i IN range(1, length(key) - 1)]) AS grams
    FROM (SELECT DISTINCT zip, lower(trim(regexp_replace(name, ' +', ' ', 'g'), ' ')) AS key FROM places)
), held AS (
    SELECT zip, key, len(grams) AS size, unnest(grams) AS gram FROM names
)
SELECT zip, a.key AS name_a, b.key AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM held a JOIN held b USING (zip, gram)
WHERE a.key < b.key
GROUP BY zip, a.key, b.key, a.size, b.size
HAVING similarity >= 0.8
