SELECT listing_id, address, zip, price, mls_status
FROM home_listings ANTI JOIN (SELECT zip FROM zip_areas WHERE NOT mapped) USING (zip)
