WITH businesses_by_area AS (
    SELECT z.market, z.zip, count(p.id) AS place_count, count(DISTINCT nullif(yelp_url, '')) AS businesses,
        avg(rating) FILTER (rating > 0 AND rating <= 5) AS mean_rating
    FROM zip_areas z LEFT JOIN places p ON p.zip = z.zip
    WHERE z.mapped
    GROUP BY ROLLUP (z.market, z.zip)
), homes_by_area AS (
    SELECT z.market, z.zip, count(listing_id) AS active_homes, median(price::DOUBLE) FILTER (price > 0) AS median_price
    FROM zip_areas z LEFT JOIN home_listings h ON h.zip = z.zip AND h.mls_status = 'active'
    WHERE z.mapped
    GROUP BY ROLLUP (z.market, z.zip)
)
SELECT CASE WHEN b.market IS NULL THEN 'all' WHEN b.zip IS NULL THEN 'market' ELSE 'zip' END AS level,
    b.*, active_homes, median_price
FROM businesses_by_area b
JOIN homes_by_area h ON h.market IS NOT DISTINCT FROM b.market AND h.zip IS NOT DISTINCT FROM b.zip
