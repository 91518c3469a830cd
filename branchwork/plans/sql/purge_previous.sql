SELECT * FROM app_performance WHERE registro_activo <> 2 OR registro_activo IS NULL
