-- The lists whose quantiles approx_price_quantiles estimates.
SELECT market, list(price ORDER BY price) AS prices
FROM home_listings JOIN zip_areas USING (zip)
WHERE mls_status = 'active' AND price > 0
GROUP BY ROLLUP (market)
HAVING count(*) > 0
