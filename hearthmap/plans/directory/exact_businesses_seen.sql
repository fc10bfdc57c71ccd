-- The true counts that approx_businesses_seen estimates.
SELECT market, date_trunc('week', make_timestamp(epoch_us(fetched_at)))::TIMESTAMP AS week_start,
    count(*) AS hits, count(DISTINCT url) AS businesses
FROM directory_hits JOIN zip_areas USING (zip)
WHERE url <> ''
GROUP BY ROLLUP (market, week_start)
