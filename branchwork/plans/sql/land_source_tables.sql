WITH landed (table_name, slice, member, amount) AS (
    SELECT 'app_performance', registro_activo, clave, vta_personal FROM app_performance
    UNION ALL SELECT 'clientes', NULL, clave, p_puntos FROM clientes
    UNION ALL SELECT 'app_ventahistorica', periodo, clave, puntos FROM app_ventahistorica
    UNION ALL SELECT 'comisiondetallenuevo', periodo, destino, importe FROM comisiondetallenuevo
)
SELECT table_name, slice, count(*) AS row_count, count(DISTINCT member) AS members,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM landed
GROUP BY ALL
