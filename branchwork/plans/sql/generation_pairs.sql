SELECT destino AS owner, fuente AS child, generation
FROM ({coded_ledger})
WHERE periodo = 202206 AND generation IS NOT NULL
