SELECT market, category, id, lat, lng, color, is_key, CASE WHEN is_key THEN 11 ELSE 8 END AS radius,
    CASE WHEN is_key THEN 3 ELSE 1.5 END::DOUBLE AS stroke, CASE WHEN is_key THEN name END AS label
FROM market_places SEMI JOIN category_groups USING (category)
WHERE is_loaded AND x IS NOT NULL
