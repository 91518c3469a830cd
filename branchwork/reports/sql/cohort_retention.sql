WITH sold AS (
    SELECT m.periodo AS cohort, h.periodo, count(DISTINCT clave) AS sellers
    FROM clientes m
    JOIN ({dated_history}) h USING (clave)
    WHERE puntos > 0 AND h.periodo >= m.periodo AND m.periodo IN (SELECT periodo FROM calendario)
    GROUP BY ALL
),
sizes AS (SELECT periodo AS cohort, count(*) AS cohort_size FROM clientes GROUP BY ALL)
SELECT cohort, periodo,
       (SELECT count(*) FROM calendario c WHERE c.periodo > cohort AND c.periodo <= sold.periodo)::INTEGER
           AS periods_since,
       cohort_size, sellers, sellers::DOUBLE / cohort_size AS retention
FROM sold
JOIN sizes USING (cohort)
