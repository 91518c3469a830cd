SELECT * REPLACE (CASE aci_registro_activo WHEN 1 THEN 2 ELSE 1 END AS aci_registro_activo)
FROM app_cli_incorporadas
WHERE aci_registro_activo = 1 OR coalesce(aci_registro_activo, -1) < 0
UNION ALL
SELECT *, 1 FROM ({sponsor_edges})
