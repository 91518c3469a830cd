WITH terminated AS (SELECT clave FROM clientes WHERE baja <> 0)
SELECT DISTINCT bridge, owner, child,
       CASE WHEN child IN (FROM terminated) THEN 'child_terminated' ELSE 'owner_terminated' END AS reason
FROM ({stacked_bridges})
WHERE status = 1 AND bridge <> 'groups'
  AND (child IN (FROM terminated) OR bridge <> 'recruits' AND owner IN (FROM terminated))
