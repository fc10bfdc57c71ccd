WITH observed AS (
    SELECT url, fetched_at, rating
    FROM directory_hits
    WHERE url <> '' AND rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, fetched_at ORDER BY request_id DESC, pos) = 1
), changes AS (
    SELECT *, rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY url ORDER BY fetched_at) AS changed FROM observed
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY url ORDER BY fetched_at)::INTEGER AS version FROM changes
)
SELECT url, version, rating, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY url ORDER BY version) AS valid_to, count(*) AS observations
FROM numbered
GROUP BY url, version, rating
