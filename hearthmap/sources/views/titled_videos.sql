-- The catalog's videos with the words of their titles.
SELECT *, [lower(w) FOR w IN regexp_extract_all(title, '[\p{L}\p{Nd}]+')] AS words
FROM video_catalog
WHERE kind = 'video'
