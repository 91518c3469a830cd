SELECT *
FROM ({coded_ledger})
WHERE generation IS NOT NULL AND periodo IS NOT NULL AND destino IS NOT NULL AND fuente IS NOT NULL
