-- An odd quarter lies exactly between two tenths and is rounded away from zero.
WITH rated AS (
    SELECT id, greatest(0, least(5, floor(rating)))::INTEGER AS stars,
        printf('%.1f', CASE WHEN abs(rating * 4) % 2 = 1 THEN round(rating * 10) / 10 ELSE rating END) AS shown
    FROM places
    WHERE isfinite(rating) AND rating <> 0
)
SELECT id, name,
    concat(coalesce(nullif(category, ''), 'Other'), ' · ' || shown || ' ' || repeat('★',
        stars) || repeat('☆', 5 - stars)) AS meta,
    coalesce(address, '') AS address,
    coalesce(nullif(redfin_url, ''), 'https://homes.example/zipcode/' || zip) AS area_link,
    nullif(yelp_url, '') AS directory_link, nullif(waymo_url, '') AS ride_link
FROM places LEFT JOIN rated USING (id)
