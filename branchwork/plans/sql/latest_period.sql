SELECT max(periodo) AS periodo FROM app_ventahistorica
