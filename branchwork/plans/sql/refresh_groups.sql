SELECT * FROM app_cli_grupo
UNION ALL
(SELECT *, 1 FROM ({period_members}) EXCEPT SELECT * FROM app_cli_grupo)
