SELECT *
FROM clientes
WHERE armadoini = 0 AND armadofin = 0 AND armadonum = 0 AND baja = 0 AND ingreso IS NOT NULL
