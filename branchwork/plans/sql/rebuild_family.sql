SELECT * REPLACE (CASE acf_registro_activo WHEN 1 THEN 2 ELSE 1 END AS acf_registro_activo)
FROM app_cli_familia
WHERE acf_registro_activo = 1 OR coalesce(acf_registro_activo, -1) < 0
UNION ALL
SELECT *, 1 FROM ({family_pairs})
