WITH RECURSIVE sites AS (
    SELECT min(id) AS site_id, count(*) AS place_count FROM located_places GROUP BY lat, lng
), neighbors AS (
    SELECT * FROM neighboring_places
    WHERE distance_m <= 100 AND a IN (SELECT site_id FROM sites) AND b IN (SELECT site_id FROM sites)
), cores AS (
    SELECT a AS core FROM neighbors GROUP BY a HAVING count(*) >= 5
), links AS MATERIALIZED (
    SELECT a, b FROM neighbors WHERE a IN (SELECT core FROM cores) AND b IN (SELECT core FROM cores)
), reached(core, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT b, origin FROM reached JOIN links ON a = core WHERE origin < b
), memberships AS (
    SELECT a AS site_id, first(origin ORDER BY distance_m, b, origin) AS district_id
    FROM neighbors JOIN reached ON core = b
    GROUP BY a
)
SELECT site_id,
    CASE WHEN site_id IN (SELECT core FROM cores) THEN 'core' WHEN district_id IS NULL
        THEN 'noise' ELSE 'border' END AS role,
    district_id, place_count
FROM sites LEFT JOIN memberships USING (site_id)
