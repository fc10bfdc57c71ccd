WITH priced AS (
    SELECT listing_id, zip, price / sqft AS price_per_sqft, median(price / sqft) OVER (PARTITION BY zip) AS zip_median
    FROM home_listings
    WHERE zip IS NOT NULL AND price > 0 AND sqft > 0
    QUALIFY count(*) OVER (PARTITION BY zip) >= 5
)
SELECT *, median(abs(price_per_sqft - zip_median)) OVER (PARTITION BY zip) AS zip_mad,
    CASE WHEN price_per_sqft > zip_median THEN 'high' ELSE 'low' END AS side
FROM priced
QUALIFY zip_mad > 0 AND abs(price_per_sqft - zip_median) > 6 * zip_mad
