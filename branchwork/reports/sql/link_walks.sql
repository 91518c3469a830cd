WITH RECURSIVE links AS (
    SELECT *
    FROM (
        SELECT 'upline' AS link_type, clave, upline AS parent FROM clientes
        UNION ALL
        SELECT 'sponsor', clave, brk_sponsor FROM clientes
    )
    WHERE parent <> 0 AND parent IN (SELECT clave FROM clientes)
),
walks AS (
    SELECT link_type, clave AS child, parent AS owner, [parent] AS passed FROM links
    UNION ALL
    SELECT w.link_type, child, parent, list_append(passed, parent)
    FROM walks w
    JOIN links l ON l.link_type = w.link_type AND l.clave = w.owner
    WHERE NOT list_contains(passed, parent)
)
SELECT link_type, owner, child, len(passed)::INTEGER AS distance, list_min(passed) AS lowest FROM walks
