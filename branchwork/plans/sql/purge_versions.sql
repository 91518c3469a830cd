WITH statuses (table_name, status, is_purged) AS (
    SELECT 'app_performance', registro_activo, registro_activo = 2 FROM app_performance
    UNION ALL SELECT 'app_cli_familia', acf_registro_activo, acf_registro_activo > 1 FROM app_cli_familia
    UNION ALL SELECT 'app_cli_grupo', acg_registro_activo, acg_registro_activo > 1 FROM app_cli_grupo
    UNION ALL SELECT 'app_cli_incorporadas', aci_registro_activo, aci_registro_activo > 1 FROM app_cli_incorporadas
    UNION ALL SELECT 'app_cli_desc', acd_registro_activo, acd_registro_activo > 1 FROM app_cli_desc
)
SELECT table_name, status, count(*) AS rows_before, count(*) FILTER (is_purged IS NOT TRUE) AS rows_after
FROM statuses
GROUP BY ALL
