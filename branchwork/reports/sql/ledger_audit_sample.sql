SELECT *
FROM (
    SELECT periodo, generation, destino, fuente,
           sha256(periodo || '|' || generation || '|' || destino || '|' || fuente) AS ticket,
           count(*) AS payments, coalesce(sum(importe), 0)::DECIMAL(28, 2) AS amount
    FROM (SELECT DISTINCT * FROM ({generation_payments}))
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY periodo, generation ORDER BY ticket) <= 50
