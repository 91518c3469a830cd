WITH placed AS (SELECT * FROM clientes WHERE armadonum > 0),
parents AS (
    SELECT DISTINCT ON (d.clave) d.clave, a.clave AS parent, a.armadodeep::BIGINT AS parent_depth
    FROM placed a
    JOIN placed d ON d.armadonum BETWEEN a.armadoini AND a.armadofin
    WHERE a.clave <> d.clave
    ORDER BY d.clave, a.armadoini DESC, a.armadofin, a.clave
)
SELECT clave, upline, coalesce(parent, 0) AS interval_parent,
       coalesce(upline, 0) <> coalesce(parent, 0) AS wrong_upline,
       (armadodeep <> parent_depth + 1) IS TRUE AS wrong_depth
FROM placed
LEFT JOIN parents USING (clave)
WHERE wrong_upline OR wrong_depth
