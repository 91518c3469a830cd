WITH listed AS ({member_snapshot}),
gaps AS (
    SELECT a.clave, d.armadodeep::BIGINT - a.armadodeep AS gap
    FROM listed a
    JOIN listed d ON d.armadonum > a.armadoini AND d.armadonum <= a.armadofin
    WHERE d.nivel >= 2
)
SELECT clave, count(*) AS cant_lideres_calif,
       count(*) FILTER (gap = 0) AS gap_0, count(*) FILTER (gap = 1) AS gap_1,
       count(*) FILTER (gap = 2) AS gap_2, count(*) FILTER (gap = 3) AS gap_3
FROM gaps
WHERE gap BETWEEN 0 AND 3
GROUP BY clave
