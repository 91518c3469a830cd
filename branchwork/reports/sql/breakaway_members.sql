WITH covered AS (
    SELECT owner AS head, child FROM ({subtree_pairs})
    UNION ALL
    SELECT clave, clave FROM ({select_version}) WHERE armadonum BETWEEN armadoini AND armadofin
)
SELECT DISTINCT owner, child FROM ({breakaway_heads}) JOIN covered USING (head)
