WITH reached AS ({link_walks}),
arrivals AS (SELECT link_type, owner, count(*) AS n FROM reached GROUP BY ALL)
SELECT link_type, owner AS clave, lowest AS cycle_id, distance AS cycle_length, n - distance AS trapped_members
FROM reached
JOIN arrivals USING (link_type, owner)
WHERE owner = child
