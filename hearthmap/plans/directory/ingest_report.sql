WITH report AS (
    SELECT market, zip, category,
        CASE WHEN ok THEN 'ok' WHEN NOT ok THEN 'failed' ELSE 'not_run' END AS outcome,
        count(request_id) OVER search AS attempts,
        count(*) FILTER (NOT ok) OVER search AS failures,
        coalesce(len([e FOR e IN entries IF e.rating >= 4]), 0) AS submitted
    FROM ingest_searches LEFT JOIN directory_pages USING (zip, categories)
    WINDOW search AS (PARTITION BY zip, category)
    QUALIFY row_number() OVER (PARTITION BY zip, category ORDER BY fetched_at DESC, request_id DESC) = 1
)
SELECT * FROM report
UNION ALL
SELECT NULL, NULL, NULL, 'total',
    coalesce(sum(attempts), 0)::BIGINT, coalesce(sum(failures), 0)::BIGINT, coalesce(sum(submitted), 0)::BIGINT
FROM report
