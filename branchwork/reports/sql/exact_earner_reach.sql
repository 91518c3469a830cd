SELECT destino, periodo, count(DISTINCT fuente)
FROM comisiondetallenuevo
WHERE destino IS NOT NULL AND periodo IS NOT NULL AND fuente <> 0
GROUP BY destino, ROLLUP (periodo)
