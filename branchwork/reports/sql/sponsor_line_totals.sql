SELECT a.clave, count(child) AS line_size,
       count(*) FILTER (d.baja = 0) AS current_members,
       count(*) FILTER (d.baja = 0 AND d.p_puntos <> 0) AS active_members,
       coalesce(sum(d.p_puntos) FILTER (d.baja = 0), 0)::DECIMAL(28, 2) AS line_sales,
       coalesce(max(distance), 0) AS line_depth
FROM clientes a
LEFT JOIN ({sponsor_closure}) ON owner = a.clave
LEFT JOIN clientes d ON d.clave = child
GROUP BY a.clave
