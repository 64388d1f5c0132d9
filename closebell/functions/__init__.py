"""Column expressions and DataFrame algorithms shared across jobs."""
