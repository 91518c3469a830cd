SELECT * FROM app_performance WHERE registro_activo = 1
