SELECT * FROM app_cli_incorporadas
UNION ALL
SELECT *, 1
FROM ({unplaced_recruits})
WHERE NOT EXISTS (
    SELECT 1 FROM app_cli_incorporadas WHERE aci_registro_activo = 1 AND aci_clave = owner AND aci_child = child
)
