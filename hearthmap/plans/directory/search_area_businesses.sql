SELECT r.request_id, row_number() OVER (PARTITION BY r.request_id ORDER BY b.rating DESC,
    b.business_id)::INTEGER AS rank,
    b.business_id, b.name, b.rating
FROM directory_requests r JOIN businesses b USING (zip)
WHERE r.mode = 'area' AND list_has_any(b.aliases, string_split(r.categories, ','))
    AND b.rating >= r.rating_min AND NOT isnan(b.rating)
QUALIFY rank <= 50
