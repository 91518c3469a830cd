WITH expected AS (SELECT brk_sponsor AS owner, clave AS child, upline FROM ({member_snapshot}) WHERE brk_sponsor <> 0),
stored AS (SELECT * FROM ({stacked_bridges}) WHERE bridge = 'recruits' AND status = 1)
SELECT owner, child,
       CASE WHEN s.child IS NULL THEN 'missing'
            WHEN s.child NOT IN (SELECT clave FROM clientes WHERE baja = 0) THEN 'child_gone'
            WHEN e.child IS NULL THEN 'sponsor_changed'
            ELSE 'upline_changed' END AS drift
FROM expected e
FULL JOIN stored s USING (owner, child)
WHERE s.child IS NULL OR e.child IS NULL OR s.upline IS DISTINCT FROM e.upline
