SELECT * FROM app_cli_desc stored (owner, child, generation, status) WHERE coalesce(status, 0) < 2
