WITH live AS ({select_version})
SELECT owner, child AS head, a.nivel_ant AS owner_rank, b.nivel_ant AS head_rank
FROM ({subtree_pairs})
JOIN live a ON a.clave = owner
JOIN live b ON b.clave = child
WHERE b.nivel_ant >= a.nivel_ant
