WITH streets AS (
    SELECT listing_id, regexp_extract_all(split_part(address, ',', 1), '[\p{L}\p{Nd}]+') AS parts,
        lower(array_to_string(parts, ' ')) AS street
    FROM home_listings
    WHERE mls_status = 'active'
), titles AS (
    SELECT video_id, ' ' || array_to_string(words, ' ') || ' ' AS padded FROM titled_videos
)
SELECT listing_id, video_id, street
FROM streets JOIN titles ON contains(padded, ' ' || street || ' ')
WHERE len(parts) >= 3
