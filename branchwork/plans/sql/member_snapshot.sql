SELECT clave, upline, brk_sponsor, armadoini, armadofin, armadonum, armadodeep,
       nivelred AS nivel, plan_nivpag1 AS nivel_ant, plan_nivpag2 AS nivel_ant_2,
       p_puntos AS vta_personal, g_puntos AS vta_grupal, plan_pghasta7 AS vta_descendencia,
       saldo, sj_celula AS grupo, sj_region AS region, saldo_puntos AS justcoins
FROM clientes
WHERE baja = 0 AND clave <> 1
