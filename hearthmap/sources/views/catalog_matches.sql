-- The catalog businesses that each ingest search finds.
SELECT b.*, s.market, s.category, coalesce(b.rating >= 4 AND NOT isnan(b.rating), false) AS qualifies
FROM businesses b JOIN ingest_searches s ON s.zip = b.zip AND list_has_any(b.aliases, string_split(s.categories, ','))
