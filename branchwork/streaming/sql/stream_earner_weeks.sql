SELECT destino, date_trunc('week', registrado)::DATE AS week_start, count(*) AS payments,
       count(*) FILTER (importe < 0) AS reversals, coalesce(sum(importe), 0)::DECIMAL(28, 2) AS amount
FROM (SELECT DISTINCT * FROM comisiondetallenuevo)
WHERE destino IS NOT NULL AND registrado IS NOT NULL
GROUP BY ALL
