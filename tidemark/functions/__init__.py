"""Column expressions and whole-table helpers (quantiles, positions)."""
