"""Column expressions: safe casts, labels, bands and exact aggregates."""
