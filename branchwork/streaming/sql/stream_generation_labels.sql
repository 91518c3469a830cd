SELECT periodo, destino AS owner, fuente AS child, max(generation) AS generation
FROM ({generation_payments})
GROUP BY ALL
