WITH placed AS ({placed_members})
SELECT a.clave AS owner, a.nivel_ant AS owner_rank, a.armadoini AS low, a.armadofin AS high,
       d.clave AS child, d.nivel_ant AS child_rank, d.nivel, d.vta_personal,
       d.armadodeep - a.armadodeep AS depth_gap
FROM placed a
JOIN placed d ON d.armadonum BETWEEN a.armadoini AND a.armadofin
WHERE a.clave <> d.clave
