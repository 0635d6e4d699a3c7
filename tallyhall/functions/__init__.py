"""Column expressions that use only built-in Spark functions, so they work in both batch and streaming queries."""
