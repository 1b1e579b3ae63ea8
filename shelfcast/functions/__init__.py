"""Column expressions used across the pipeline; all are native Spark expressions."""
