"""Column expressions and small DataFrame helpers, implemented with built-in Spark functions only."""
