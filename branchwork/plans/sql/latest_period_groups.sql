SELECT grupo AS owner, clave AS child
FROM app_ventahistorica
JOIN ({latest_period}) USING (periodo)
