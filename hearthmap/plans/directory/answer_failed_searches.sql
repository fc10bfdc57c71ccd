SELECT r.request_id, row_number() OVER (PARTITION BY r.request_id ORDER BY p.rating DESC, p.id)::INTEGER AS rank,
    p.id, p.name, p.category, p.rating
FROM directory_requests r
JOIN places p ON p.zip = r.zip
JOIN category_groups g ON g.category = p.category
WHERE r.mode = 'area' AND r.status IS DISTINCT FROM 200
    AND list_has_any(string_split(g.aliases, ','), string_split(r.categories, ','))
    AND p.rating BETWEEN r.rating_min AND 5
QUALIFY rank <= 50
