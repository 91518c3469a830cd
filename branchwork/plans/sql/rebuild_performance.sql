SELECT * REPLACE (CASE registro_activo WHEN 1 THEN 2 ELSE registro_activo END AS registro_activo)
FROM app_performance
WHERE registro_activo IS NULL OR registro_activo NOT IN (0, 2)
UNION ALL BY NAME
SELECT r.*, l.lideres_calificadas, 1 AS registro_activo
FROM ({attach_recruit_metrics}) r
JOIN ({attach_leader_counts}) l ON l.clave = r.clave
