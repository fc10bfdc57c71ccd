-- The profiles that similar_neighborhoods and neighborhood_types compare.
SELECT zip, market, list(place_count ORDER BY category) AS counts
FROM (
    SELECT zip, s.market, category, count(id) AS place_count
    FROM ingest_searches s LEFT JOIN places USING (zip, category)
    GROUP BY ALL
)
GROUP BY zip, market
HAVING sum(place_count) >= 20
