WITH requests AS (
    SELECT market, zip, category, request_id, fetched_at, ok,
        epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY market ORDER BY fetched_at) AS pause
    FROM directory_pages JOIN ingest_searches USING (zip, categories)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY market ORDER BY fetched_at) AS run FROM requests
)
SELECT market, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(DISTINCT request_id) AS requests,
    count(DISTINCT (zip, category)) FILTER (ok) AS searches_ok, searches_ok = searches AS complete
FROM numbered JOIN (SELECT market, count(*) AS searches FROM ingest_searches GROUP BY market) USING (market)
GROUP BY market, run, searches
