WITH rebuilt AS ({rebuild_family})
SELECT 'rebuild' AS step, *, (SELECT count(*) FROM ({family_pairs})) AS rows_written
FROM rebuilt
UNION ALL
SELECT 'rollback', owner, child, status, 0
FROM (WITH app_cli_familia AS (FROM rebuilt) FROM ({rollback_bridges}))
WHERE bridge = 'family'
