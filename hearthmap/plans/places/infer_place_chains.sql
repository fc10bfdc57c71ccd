WITH inferred AS (
    SELECT p.id, first(c.chain ORDER BY c.priority, c.chain) AS inferred_chain
    FROM places p JOIN chain_names c ON contains(lower(p.name), lower(c.chain))
    GROUP BY p.id
)
SELECT id, inferred_chain,
    coalesce(list_has_any(key_chains, [chain, name]), false) AS was_key,
    coalesce(list_has_any(key_chains, [coalesce(nullif(chain, ''), inferred_chain), name]), false) AS is_key
FROM places p
LEFT JOIN inferred USING (id)
LEFT JOIN zip_areas z ON z.zip = p.zip AND z.mapped
LEFT JOIN markets m ON m.market = z.market
