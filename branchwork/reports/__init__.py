"""Read-only analyses. Each takes a session and a ``source`` of tables, and returns a DataFrame."""
