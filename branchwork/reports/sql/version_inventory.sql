SELECT bridge, status, count(*) AS row_count,
       count(DISTINCT [owner, child]) AS pairs,
       count(DISTINCT owner) AS owners,
       count(*) - count(owner) AS ownerless_rows,
       max(owner_rows) AS largest_owner_rows,
       count(*) FILTER (is_stale) AS stale_rows
FROM (
    SELECT *, count(owner) OVER (PARTITION BY bridge, status, owner) AS owner_rows,
           child NOT IN (SELECT clave FROM clientes WHERE baja = 0) AS is_stale
    FROM ({stacked_bridges})
)
GROUP BY bridge, status
