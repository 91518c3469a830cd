WITH RECURSIVE lines AS (
    SELECT clave, [clave] AS line
    FROM clientes m
    WHERE NOT EXISTS (SELECT 1 FROM clientes parent WHERE parent.clave = m.upline AND m.upline <> 0)
    UNION ALL
    SELECT m.clave, list_append(line, m.clave) FROM lines JOIN clientes m ON m.upline = lines.clave AND m.upline <> 0
),
numbered AS (SELECT *, row_number() OVER (ORDER BY line) AS n FROM lines),
ends AS (SELECT clave, max(n) AS last_n FROM (SELECT unnest(line) AS clave, n FROM numbered) GROUP BY ALL)
SELECT clave, coalesce(n, 0) AS armadoini, coalesce(last_n, 0) AS armadofin, coalesce(n, 0) AS armadonum,
       coalesce(len(line) - 1, 0)::INTEGER AS armadodeep, line[1] AS root_id
FROM clientes
LEFT JOIN numbered USING (clave)
LEFT JOIN ends USING (clave)
