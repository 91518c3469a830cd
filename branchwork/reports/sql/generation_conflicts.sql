SELECT periodo, destino, fuente,
       list(DISTINCT generation ORDER BY generation) AS generations,
       max(generation) AS winning_generation,
       first(generation ORDER BY registrado DESC, generation DESC)
           FILTER (importe > 0 AND registrado IS NOT NULL) AS latest_generation
FROM ({generation_payments})
GROUP BY ALL
HAVING count(DISTINCT generation) > 1
