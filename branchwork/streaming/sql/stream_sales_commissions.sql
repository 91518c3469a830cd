WITH sold AS (
    SELECT clave, periodo, sum(puntos) AS points FROM (SELECT DISTINCT * FROM app_ventahistorica) GROUP BY ALL
),
paid AS (
    SELECT fuente AS clave, periodo, sum(importe) AS commission
    FROM (SELECT DISTINCT * FROM comisiondetallenuevo)
    GROUP BY ALL
),
both_sides AS (
    SELECT clave, periodo, coalesce(points, 0)::DECIMAL(28, 2) AS points,
           coalesce(commission, 0)::DECIMAL(28, 2) AS commission
    FROM sold
    FULL JOIN paid USING (clave, periodo)
)
SELECT *, CASE WHEN points > 0 AND commission <= 0 THEN 'unpaid'
               WHEN commission > 0 AND points <= 0 THEN 'unbacked' ELSE 'ok' END AS outcome
FROM both_sides
WHERE clave <> 0 AND periodo IS NOT NULL
