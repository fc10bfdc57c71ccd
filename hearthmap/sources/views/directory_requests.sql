-- Directory requests with their kind and their defaults.
SELECT * EXCLUDE (categories),
    CASE WHEN zip <> '' THEN 'area' WHEN name <> '' THEN 'lookup' ELSE 'invalid' END AS mode,
    CASE WHEN zip <> '' THEN coalesce(nullif(categories, ''), 'restaurants,food') END AS categories,
    coalesce(nullif(try_cast(
        regexp_extract(rating, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE), 0), 4) AS rating_min
FROM directory_pages
