SELECT clave, NOT bool_or(periodo = 202206) AS lapsed
FROM app_ventahistorica WHERE puntos > 0 GROUP BY clave HAVING bool_or(periodo = 202205)
