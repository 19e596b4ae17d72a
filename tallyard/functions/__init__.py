"""Column expressions for time, text, numbers, hashing and statistical tests."""
