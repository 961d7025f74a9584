"""Column expressions based on Spark's built-in functions, and two small NumPy helpers."""
