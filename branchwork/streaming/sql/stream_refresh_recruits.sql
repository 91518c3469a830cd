SELECT * FROM ({refresh_recruits})
