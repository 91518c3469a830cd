WITH unlabelled AS (
    SELECT * REPLACE (CASE acd_registro_activo WHEN 1 THEN 2 ELSE 1 END AS acd_registro_activo)
    FROM app_cli_desc
    WHERE acd_registro_activo = 1 OR coalesce(acd_registro_activo, -1) < 0
    UNION ALL
    SELECT *, 1 FROM ({leader_descendants})
)
SELECT * FROM (WITH app_cli_desc AS (SELECT * FROM unlabelled) SELECT * FROM ({label_generations}))
