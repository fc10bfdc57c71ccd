WITH sites AS (
    SELECT category, min(id) AS id FROM located_places GROUP BY category, lat, lng
), neighbors AS (
    SELECT DISTINCT a AS id, category AS other_category FROM neighboring_places JOIN sites ON id = b
)
SELECT category, other_category, count(s.id) AS sites, count(n.id) AS sites_with_neighbor,
    count(n.id) / nullif(count(s.id), 0) AS neighbor_share
FROM (SELECT a.category, b.category AS other_category FROM category_groups a,
    category_groups b WHERE a.category <> b.category)
LEFT JOIN sites s USING (category)
LEFT JOIN neighbors n USING (id, other_category)
GROUP BY ALL
