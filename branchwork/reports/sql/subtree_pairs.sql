WITH live AS ({select_version})
SELECT a.clave AS owner, d.clave AS child, d.armadodeep - a.armadodeep AS depth_gap
FROM live a
JOIN live d ON d.armadonum BETWEEN a.armadoini AND a.armadofin
WHERE a.clave <> d.clave
