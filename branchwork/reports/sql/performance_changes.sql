SELECT *
FROM (
    SELECT clave,
           CASE WHEN o.clave IS NULL THEN 'joined' WHEN n.clave IS NULL THEN 'left' ELSE 'changed' END AS change_type,
           list_where(
               ['upline', 'brk_sponsor', 'nivel', 'nivel_ant', 'grupo', 'region'],
               CASE WHEN o.clave = n.clave THEN [
                   o.upline IS DISTINCT FROM n.upline, o.brk_sponsor IS DISTINCT FROM n.brk_sponsor,
                   o.nivel IS DISTINCT FROM n.nivel, o.nivel_ant IS DISTINCT FROM n.nivel_ant,
                   o.grupo IS DISTINCT FROM n.grupo, o.region IS DISTINCT FROM n.region
               ] ELSE [false] END
           ) AS changed_columns,
           o.nivel_ant AS old_rank, n.nivel_ant AS new_rank
    FROM (SELECT * FROM app_performance WHERE registro_activo = 2) o
    FULL JOIN ({select_version}) n USING (clave)
)
WHERE change_type <> 'changed' OR len(changed_columns) > 0
