WITH active AS (SELECT clave FROM clientes WHERE baja = 0),
nearest AS (
    SELECT DISTINCT ON (child) *
    FROM ({link_walks})
    WHERE link_type = 'upline' AND owner IN (SELECT * FROM active)
    ORDER BY child, distance
)
SELECT clave, owner AS active_upline, distance - 1 AS skipped
FROM active
LEFT JOIN nearest ON child = clave AND owner <> clave
