SELECT sj_celula AS owner, clave AS child
FROM clientes
WHERE periodo = 202207 AND baja = 0 AND brk_sponsor <> 0
