SELECT clave, coalesce(nivel_ant - nivel, 0) FROM app_performance WHERE registro_activo = 2
