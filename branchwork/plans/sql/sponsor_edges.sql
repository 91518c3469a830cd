SELECT brk_sponsor AS owner, clave AS child, nivel_ant, upline
FROM ({select_version})
WHERE brk_sponsor <> 0
