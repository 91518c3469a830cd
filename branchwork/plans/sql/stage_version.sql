SELECT * FROM app_cli_incorporadas stored (owner, child, nivel_ant, upline, status)
UNION ALL
SELECT *, 0 FROM ({sponsor_edges})
