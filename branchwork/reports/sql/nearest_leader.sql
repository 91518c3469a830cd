WITH below AS ({placed_below}),
leaders AS (
    SELECT DISTINCT ON (child) * FROM below WHERE owner_rank > 1 ORDER BY child, low DESC, high, owner
),
superiors AS (
    SELECT DISTINCT ON (child) * FROM below WHERE owner_rank > child_rank ORDER BY child, low DESC, high, owner
)
SELECT clave, l.owner AS leader, l.depth_gap AS levels_up, s.owner AS superior
FROM ({placed_members})
LEFT JOIN leaders l ON l.child = clave
LEFT JOIN superiors s ON s.child = clave
