SELECT * FROM app_performance WHERE registro_activo = 1 AND armadonum > 0
