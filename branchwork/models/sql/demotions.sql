SELECT clave, n.nivel_ant < o.nivel_ant AS demoted
FROM app_performance o JOIN app_performance n USING (clave)
WHERE o.registro_activo = 2 AND n.registro_activo = 1 AND o.nivel_ant > 1 AND n.nivel_ant IS NOT NULL
