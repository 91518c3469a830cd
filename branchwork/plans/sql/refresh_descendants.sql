SELECT * FROM app_cli_desc
UNION ALL
SELECT *, 0, 1
FROM (
    SELECT * FROM ({period_members})
    EXCEPT
    SELECT acd_clave, acd_child FROM app_cli_desc WHERE acd_registro_activo = 1
)
