SELECT owner, child, generation, greatest(status, 0) + 1 AS status
FROM app_cli_desc stored (owner, child, generation, status)
