SELECT clave,
       coalesce(list(owner ORDER BY low, high DESC, owner) FILTER (owner IS NOT NULL), []) AS ancestors,
       coalesce(list(owner ORDER BY low, high DESC, owner) FILTER (owner_rank > 1), []) AS leader_ancestors
FROM ({placed_members})
LEFT JOIN ({placed_below}) ON child = clave
GROUP BY clave
