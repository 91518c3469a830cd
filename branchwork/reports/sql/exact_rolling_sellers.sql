WITH sales AS (SELECT * FROM ({dated_history}) WHERE grupo IS NOT NULL AND puntos > 0)
SELECT w.grupo, w.periodo, count(DISTINCT s.clave)
FROM (SELECT DISTINCT grupo, periodo, ordinal FROM sales) w
JOIN sales s ON s.grupo = w.grupo AND w.ordinal - s.ordinal BETWEEN 0 AND 11
GROUP BY ALL
