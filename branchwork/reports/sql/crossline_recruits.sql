WITH placed AS (SELECT * FROM clientes WHERE armadonum > 0),
strays AS (
    SELECT m.clave, m.brk_sponsor, m.armadodeep,
           least(m.armadonum, s.armadonum) AS leftmost, greatest(m.armadonum, s.armadonum) AS rightmost
    FROM placed m
    JOIN placed s ON s.clave = m.brk_sponsor AND s.clave <> m.clave
    WHERE m.baja = 0 AND m.brk_sponsor <> 0 AND (m.armadonum BETWEEN s.armadoini AND s.armadofin) IS NOT TRUE
)
SELECT DISTINCT ON (m.clave)
       m.clave, m.brk_sponsor, a.clave AS common_ancestor, m.armadodeep - a.armadodeep AS levels_up
FROM strays m
LEFT JOIN placed a ON a.armadoini <= leftmost AND rightmost <= a.armadofin
ORDER BY m.clave, a.armadoini DESC, a.armadofin, a.clave
