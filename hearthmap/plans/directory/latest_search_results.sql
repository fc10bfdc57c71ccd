-- The sets from which plan_covering_searches picks.
SELECT market, zip, category, urls
FROM ingest_results
QUALIFY row_number() OVER (PARTITION BY zip, category ORDER BY fetched_at DESC, request_id DESC) = 1
