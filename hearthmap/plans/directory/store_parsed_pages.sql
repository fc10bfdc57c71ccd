SELECT request_id, ok AS readable, len(entries)::INTEGER AS businesses,
    coalesce(len(list_filter(entries, lambda e: e.rating >= 4)), 0)::INTEGER AS well_rated,
    entries[1].name AS first_name
FROM directory_pages
