-- Places after the market backfill.
SELECT p.* REPLACE (coalesce(z.market, p.market) AS market) FROM places p LEFT JOIN zip_areas z ON z.zip = p.zip
