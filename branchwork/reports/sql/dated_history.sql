SELECT h.*, ordinal
FROM (SELECT DISTINCT * FROM app_ventahistorica) h
JOIN (SELECT periodo, row_number() OVER (ORDER BY periodo) AS ordinal FROM calendario) USING (periodo)
