WITH rebuilt_groups AS ({rebuild_groups}),
rebuilt_recruits AS ({rebuild_recruits}),
rebuilt_descendants AS ({rebuild_descendants})
SELECT * FROM (
    WITH app_cli_grupo AS (SELECT * FROM rebuilt_groups),
         app_cli_incorporadas AS (SELECT * FROM rebuilt_recruits),
         app_cli_desc AS (SELECT * FROM rebuilt_descendants),
         rebuilt AS ({stacked_bridges}),
         refreshed_groups AS ({refresh_groups}),
         refreshed_recruits AS ({refresh_recruits}),
         refreshed_descendants AS ({refresh_descendants}),
         refreshed AS (
             WITH app_cli_grupo AS (SELECT * FROM refreshed_groups),
                  app_cli_incorporadas AS (SELECT * FROM refreshed_recruits),
                  app_cli_desc AS (SELECT * FROM refreshed_descendants)
             SELECT * FROM ({stacked_bridges})
         )
    SELECT * EXCLUDE (status)
    FROM (
        SELECT *, 'rebuild' AS origin FROM rebuilt
        UNION ALL
        SELECT *, 'refresh' FROM (SELECT * FROM refreshed EXCEPT ALL SELECT * FROM rebuilt)
    )
    WHERE status = 1 AND bridge <> 'family'
)
