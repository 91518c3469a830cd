SELECT clave, count(DISTINCT periodo)::INTEGER AS periods_sold,
       (max(max(ordinal)) OVER () - max(ordinal))::INTEGER AS periods_idle, sum(puntos)::DECIMAL(28, 2) AS points
FROM ({dated_history}) WHERE puntos > 0 GROUP BY clave
