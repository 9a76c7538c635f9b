"""Column functions: exact decimal money helpers."""
