SELECT acd_clave AS owner, acd_generation AS generation, count(*) AS members,
       count(*) - count(clave) AS missing_members,
       count(*) FILTER (vta_personal <> 0) AS active_members,
       count(*) FILTER (nivel >= 2) AS leaders,
       coalesce(sum(vta_personal), 0)::DECIMAL(28, 2) AS generation_sales
FROM (SELECT DISTINCT * FROM app_cli_desc WHERE acd_registro_activo = 1 AND acd_clave IS NOT NULL)
LEFT JOIN ({select_version}) ON clave = acd_child
GROUP BY ALL
