WITH numbered AS (
    SELECT *, translate(codigo, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code,
           row_number() OVER (
               PARTITION BY destino, fuente, periodo, code, importe
               ORDER BY registrado NULLS LAST, codigo NULLS LAST, concepto NULLS LAST
           ) AS n
    FROM (SELECT DISTINCT * FROM comisiondetallenuevo)
)
SELECT r.* EXCLUDE (code, n), p.n IS NOT NULL AS matched, p.registrado AS paid_at
FROM numbered r
LEFT JOIN numbered p
    ON p.importe = -r.importe AND p.n = r.n AND p.code IS NOT DISTINCT FROM r.code
    AND p.destino IS NOT DISTINCT FROM r.destino AND p.fuente IS NOT DISTINCT FROM r.fuente
    AND p.periodo IS NOT DISTINCT FROM r.periodo
WHERE r.importe < 0
