WITH placed AS (SELECT * FROM clientes WHERE armadonum > 0),
sellers AS (SELECT * FROM placed WHERE baja = 0),
legs AS (
    SELECT h.upline, h.clave AS leg, coalesce(sum(s.p_puntos), 0) AS sales
    FROM placed h
    LEFT JOIN sellers s ON s.armadonum BETWEEN h.armadoini AND h.armadofin
    GROUP BY ALL
)
SELECT a.clave, count(*) AS legs, sum(sales)::DECIMAL(28, 2) AS total_sales,
       first(leg ORDER BY sales DESC, leg) AS top_leg, max(sales)::DECIMAL(28, 2) AS top_leg_sales,
       CASE WHEN sum(sales) > 0 THEN max(sales)::DOUBLE / sum(sales)::DOUBLE END AS top_leg_share
FROM sellers a
JOIN legs ON legs.upline = a.clave AND leg <> a.clave
GROUP BY a.clave
