SELECT 'recruits' AS bridge, aci_clave AS owner, aci_child AS child, aci_nivel_ant AS nivel_ant, aci_upline AS upline,
       NULL::INTEGER AS generation, aci_registro_activo AS status
FROM app_cli_incorporadas
UNION ALL
SELECT 'family', acf_clave, acf_child, NULL, NULL, NULL, acf_registro_activo FROM app_cli_familia
UNION ALL
SELECT 'groups', acg_clave, acg_child, NULL, NULL, NULL, acg_registro_activo FROM app_cli_grupo
UNION ALL
SELECT 'descendants', acd_clave, acd_child, NULL, NULL, acd_generation, acd_registro_activo FROM app_cli_desc
