"""Column expressions and small per-page helpers that run on executors."""
