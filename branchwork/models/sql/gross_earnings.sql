SELECT destino, periodo, count(*) FILTER (importe > 0) AS payments,
       coalesce(sum(importe) FILTER (importe > 0), 0)::DECIMAL(28, 2) AS paid,
       coalesce(-sum(importe) FILTER (importe < 0), 0)::DECIMAL(28, 2) AS reversed
FROM (SELECT DISTINCT * FROM comisiondetallenuevo)
WHERE destino IS NOT NULL
GROUP BY ALL
