SELECT grupo, coalesce(sum(puntos) FILTER (periodo = 202205), 0)::DECIMAL(28, 2) AS last_points,
       coalesce(sum(puntos) FILTER (periodo = 202206), 0)::DECIMAL(28, 2) AS actual_points
FROM (SELECT DISTINCT * FROM app_ventahistorica)
WHERE grupo IS NOT NULL GROUP BY grupo HAVING bool_or(periodo = 202205)
