SELECT * REPLACE (CASE registro_activo WHEN 0 THEN 1 WHEN 1 THEN 2 ELSE registro_activo END AS registro_activo)
FROM app_performance
