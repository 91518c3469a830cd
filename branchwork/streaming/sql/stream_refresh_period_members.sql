SELECT 'descendants' AS bridge, acd_clave AS owner, acd_child AS child, acd_generation AS generation
FROM ({refresh_descendants})
WHERE acd_registro_activo = 1
UNION ALL
SELECT 'groups', acg_clave, acg_child, NULL FROM ({refresh_groups}) WHERE acg_registro_activo = 1
