SELECT owner, periodo, count(*) AS sale_rows, coalesce(sum(puntos), 0)::DECIMAL(28, 2) AS points
FROM (SELECT DISTINCT * FROM app_ventahistorica)
JOIN ({placed_below}) ON child = clave
WHERE owner_rank > 1 AND periodo IS NOT NULL
GROUP BY ALL
