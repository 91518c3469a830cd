WITH known AS (SELECT clave FROM clientes UNION SELECT 0)
SELECT clave, 'no_upline' AS problem FROM clientes WHERE (upline IS NULL OR upline = 0) AND clave <> 1
UNION ALL SELECT clave, 'unknown_upline' FROM clientes WHERE upline NOT IN (SELECT * FROM known)
UNION ALL SELECT clave, 'unknown_sponsor' FROM clientes WHERE brk_sponsor NOT IN (SELECT * FROM known)
UNION ALL SELECT clave, 'unknown_group' FROM clientes WHERE sj_celula NOT IN (SELECT * FROM known)
UNION ALL SELECT clave, 'own_upline' FROM clientes WHERE upline = clave
UNION ALL SELECT clave, 'own_sponsor' FROM clientes WHERE brk_sponsor = clave
UNION ALL SELECT clave, 'no_status' FROM clientes WHERE baja IS NULL
UNION ALL SELECT clave, 'no_enrolment' FROM clientes WHERE ingreso IS NULL
UNION ALL SELECT clave, 'bad_position' FROM clientes
WHERE concat(sign(armadoini), sign(armadofin), sign(armadonum)) NOT IN ('000', '111')
