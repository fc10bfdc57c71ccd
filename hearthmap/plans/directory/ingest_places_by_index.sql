SELECT * FROM places_added_by_pages
