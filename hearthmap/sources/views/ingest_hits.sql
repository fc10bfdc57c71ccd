-- The businesses that ingest searches returned.
SELECT h.*, s.market, s.category
FROM directory_hits h JOIN ingest_searches s USING (zip, categories)
