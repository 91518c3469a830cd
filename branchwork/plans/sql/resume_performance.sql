WITH staged AS (SELECT * FROM app_performance WHERE registro_activo = 0),
leaders AS (
    SELECT a.clave, count(*) AS n
    FROM staged a
    JOIN staged d ON d.armadonum > a.armadoini AND d.armadonum <= a.armadofin
    WHERE d.nivel >= 2 AND d.armadodeep::BIGINT - a.armadodeep BETWEEN 0 AND 3
    GROUP BY a.clave
),
recruits AS (
    SELECT brk_sponsor, count(*) AS n, sum(vta_personal) AS sales FROM staged WHERE vta_personal <> 0 GROUP BY ALL
)
SELECT * FROM app_performance WHERE NOT EXISTS (SELECT 1 FROM staged)
UNION ALL
SELECT * REPLACE (CASE registro_activo WHEN 1 THEN 2 ELSE registro_activo END AS registro_activo)
FROM app_performance
WHERE EXISTS (SELECT 1 FROM staged) AND (registro_activo IS NULL OR registro_activo NOT IN (0, 2))
UNION ALL
SELECT s.* REPLACE (
    1 AS registro_activo,
    coalesce(l.n, 0) AS lideres_calificadas,
    coalesce(r.n, 0) AS incorporadas_activas,
    coalesce(r.sales, 0)::DECIMAL(28, 2) AS vta_incorporadas
)
FROM staged s
LEFT JOIN leaders l ON l.clave = s.clave
LEFT JOIN recruits r ON r.brk_sponsor = s.clave
