WITH labeled AS (
    SELECT z.market, b.zip, CASE WHEN b.rating > 0 AND b.rating <= 5
        AND NOT isnan(b.rating) THEN b.rating END AS rating,
        coalesce(c.chain, '(independent)') AS chain
    FROM businesses b
    JOIN zip_areas z USING (zip)
    LEFT JOIN chain_names c ON contains(lower(b.name), lower(c.chain))
    QUALIFY row_number() OVER (PARTITION BY b.business_id ORDER BY c.priority, c.chain) = 1
), whole AS (
    SELECT market, count(*) AS total, avg(rating) FILTER (chain = '(independent)')
        AS baseline FROM labeled GROUP BY market
)
SELECT market, chain, count(*) AS stores, count(DISTINCT zip) AS zips, count(*) / total AS market_share,
    avg(rating) AS mean_rating, avg(rating) / baseline AS rating_ratio
FROM labeled JOIN whole USING (market)
GROUP BY market, chain, total, baseline
