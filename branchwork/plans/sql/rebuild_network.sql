WITH performance AS MATERIALIZED ({rebuild_performance}),
positioned AS (SELECT * FROM performance WHERE (registro_activo = 1 AND armadonum = 0) IS NOT TRUE),
next_family AS (WITH app_performance AS (SELECT * FROM positioned) SELECT * FROM ({rebuild_family})),
next_groups AS ({rebuild_groups}),
next_recruits AS (WITH app_performance AS (SELECT * FROM performance) SELECT * FROM ({rebuild_recruits})),
next_descendants AS (WITH app_performance AS (SELECT * FROM positioned) SELECT * FROM ({rebuild_descendants}))
SELECT * FROM (
    WITH app_cli_familia AS (SELECT * FROM next_family),
         app_cli_grupo AS (SELECT * FROM next_groups),
         app_cli_incorporadas AS (SELECT * FROM next_recruits),
         app_cli_desc AS (SELECT * FROM next_descendants)
    SELECT * FROM ({stacked_bridges})
)
