WITH unlisted AS (
    SELECT name_key
    FROM (SELECT lower(trim(regexp_replace(name, ' +', ' ', 'g'), ' ')) AS name_key FROM businesses)
    ANTI JOIN chain_names ON contains(name_key, lower(chain))
    WHERE name_key <> ''
)
SELECT name_key, count(*) AS stores
FROM unlisted
GROUP BY name_key
HAVING count(*) >= greatest(3, (SELECT count(*) / 1000 FROM unlisted))
