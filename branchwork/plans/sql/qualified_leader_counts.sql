WITH listed AS ({member_snapshot})
SELECT a.clave, count(*) AS cant_lideres_calif
FROM listed a
JOIN listed d ON d.armadonum > a.armadoini AND d.armadonum <= a.armadofin
WHERE d.nivel >= 2 AND d.armadodeep::BIGINT - a.armadodeep BETWEEN 0 AND 3
GROUP BY a.clave
