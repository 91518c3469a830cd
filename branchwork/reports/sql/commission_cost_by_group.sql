WITH payments AS (SELECT DISTINCT * FROM comisiondetallenuevo WHERE periodo IS NOT NULL),
memberships AS (
    SELECT clave, periodo, min(grupo) AS grupo
    FROM app_ventahistorica
    WHERE grupo IS NOT NULL AND periodo IS NOT NULL
    GROUP BY ALL
)
SELECT grupo, p.periodo, count(*) AS payments, count(DISTINCT fuente) AS sellers,
       coalesce(sum(importe), 0)::DECIMAL(28, 2) AS amount
FROM payments p
ASOF LEFT JOIN memberships m ON m.clave = p.fuente AND p.periodo >= m.periodo
GROUP BY ALL
