SELECT market, category, count(*) AS place_count,
    rank() OVER (PARTITION BY market ORDER BY count(*) DESC)::INTEGER AS rank
FROM backfilled_places
GROUP BY market, category
