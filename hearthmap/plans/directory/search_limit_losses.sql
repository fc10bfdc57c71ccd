SELECT market, zip, category, count(business_id) AS matches, count(*) FILTER (qualifies) AS qualified,
    greatest(qualified - 50, 0) AS lost,
    CASE WHEN qualified > 50 THEN (list(rating ORDER BY rating DESC) FILTER (qualifies))[50] END AS cutoff_rating,
    count(*) FILTER (qualifies AND yelp_url IS NULL) AS not_stored
FROM ingest_searches
LEFT JOIN catalog_matches USING (market, zip, category)
LEFT JOIN (SELECT DISTINCT yelp_url FROM places WHERE yelp_url <> '') ON yelp_url = url
GROUP BY market, zip, category
