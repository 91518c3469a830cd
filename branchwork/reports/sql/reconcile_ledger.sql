WITH live AS ({select_version}),
leaders AS (SELECT clave FROM app_performance WHERE nivel_ant > 1),
judged AS (
    SELECT destino, fuente, importe,
           CASE WHEN destino IS NULL OR fuente IS NULL THEN 'missing_id'
                WHEN destino = fuente THEN 'self_payment'
                WHEN a.clave IS NULL THEN 'earner_not_live'
                WHEN d.clave IS NULL THEN 'source_not_live'
                WHEN destino NOT IN (SELECT * FROM leaders) THEN 'earner_not_leader'
                WHEN (d.armadonum BETWEEN a.armadoini AND a.armadofin) IS NOT TRUE THEN 'not_below' END AS reason
    FROM (SELECT DISTINCT * FROM ({coded_ledger}) WHERE periodo = 202206 AND generation IS NOT NULL)
    LEFT JOIN live a ON a.clave = destino
    LEFT JOIN live d ON d.clave = fuente
)
SELECT destino, fuente, reason, count(*) AS payments, coalesce(sum(importe), 0)::DECIMAL(28, 2) AS amount
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
