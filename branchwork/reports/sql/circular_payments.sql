WITH RECURSIVE arrows AS (
    SELECT DISTINCT periodo, fuente, destino FROM ({generation_payments}) WHERE importe > 0 AND fuente <> destino
),
reaches AS (
    SELECT periodo, destino AS origin, destino AS reached FROM arrows
    UNION
    SELECT r.periodo, origin, destino FROM reaches r JOIN arrows a ON a.periodo = r.periodo AND a.fuente = r.reached
)
SELECT there.periodo, there.origin AS clave, min(there.reached) AS ring_id, count(*) AS ring_size
FROM reaches there
JOIN reaches back ON back.periodo = there.periodo AND back.origin = there.reached AND back.reached = there.origin
GROUP BY ALL
HAVING count(*) > 1
