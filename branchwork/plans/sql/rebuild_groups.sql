SELECT * REPLACE (CASE acg_registro_activo WHEN 1 THEN 2 ELSE 1 END AS acg_registro_activo)
FROM app_cli_grupo
WHERE acg_registro_activo = 1 OR coalesce(acg_registro_activo, -1) < 0
UNION ALL
SELECT *, 1 FROM ({latest_period_groups})
