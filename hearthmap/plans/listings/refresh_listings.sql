WITH incoming AS (
    SELECT f.*, z.market, z.neighborhood, z.city, g.lat, g.lng, g.request_id
    FROM keyed_feed f JOIN zip_areas z ON z.zip = f.zip AND z.mapped LEFT JOIN latest_geocodes g USING (address_key)
), refreshed AS (
    SELECT zip FROM zip_areas WHERE mapped AND market NOT IN (SELECT market FROM incoming WHERE request_id IS NULL)
)
SELECT * EXCLUDE (listing_id), false AS inserted FROM home_listings ANTI JOIN refreshed USING (zip)
UNION ALL
SELECT split_part(address, ',', 1), 'RPOI', address, neighborhood, city, zip, lat, lng,
    price, beds, baths, sqft, 'active', redfin_url, true
FROM incoming SEMI JOIN refreshed USING (zip)
