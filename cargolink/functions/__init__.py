"""Column expressions for text, time and cargo quantities, using Spark's built-in functions."""
