SELECT e.periodo, nivelred, list(income ORDER BY income)
FROM (
    SELECT destino, periodo, sum(importe) AS income FROM (SELECT DISTINCT * FROM comisiondetallenuevo) GROUP BY ALL
) e
LEFT JOIN clientes ON clave = destino
WHERE destino IS NOT NULL AND e.periodo IS NOT NULL AND income IS NOT NULL
GROUP BY ALL
