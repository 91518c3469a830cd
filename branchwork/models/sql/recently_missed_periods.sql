SELECT clave, 5 - count(DISTINCT periodo)
FROM app_ventahistorica WHERE puntos > 0 AND periodo BETWEEN 202201 AND 202205 GROUP BY clave
