SELECT * FROM ({refresh_recruits}) refreshed (owner, child, nivel_ant, upline, status)
