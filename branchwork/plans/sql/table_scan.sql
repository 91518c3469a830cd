SELECT * FROM clientes
