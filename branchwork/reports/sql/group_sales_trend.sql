WITH sales AS (SELECT * FROM ({dated_history}) WHERE grupo IS NOT NULL),
spans AS (SELECT grupo, min(periodo) AS first_period, max(periodo) AS last_period FROM sales GROUP BY ALL),
filled AS (
    SELECT g.grupo, c.periodo, count(DISTINCT clave) FILTER (puntos > 0) AS sellers,
           coalesce(sum(puntos), 0)::DECIMAL(28, 2) AS points
    FROM spans g
    JOIN calendario c ON c.periodo BETWEEN first_period AND last_period
    LEFT JOIN sales s ON s.grupo = g.grupo AND s.periodo = c.periodo
    GROUP BY ALL
)
SELECT *, (points - lag(points) OVER in_order)::DECIMAL(28, 2) AS points_change,
       (avg(points) OVER (in_order ROWS 2 PRECEDING))::DOUBLE AS moving_average
FROM filled
WINDOW in_order AS (PARTITION BY grupo ORDER BY periodo)
