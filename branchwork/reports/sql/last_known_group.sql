WITH latest AS (
    SELECT DISTINCT ON (clave) clave, grupo AS last_group, periodo AS last_period
    FROM app_ventahistorica
    WHERE grupo IS NOT NULL AND periodo IS NOT NULL
    ORDER BY clave, periodo DESC, registrado DESC NULLS LAST, grupo
)
SELECT clave, last_group, last_period,
       coalesce(last_period = ({latest_period}), false) AS in_latest_period,
       coalesce(last_group = sj_celula, false) AS matches_master
FROM clientes
LEFT JOIN latest USING (clave)
WHERE baja = 0
