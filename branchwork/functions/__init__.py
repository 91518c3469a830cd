"""Column expressions for business rules shared across jobs."""
