SELECT brk_sponsor AS owner, clave AS child, 0 AS nivel_ant, upline
FROM ({newcomers})
WHERE brk_sponsor <> 0
