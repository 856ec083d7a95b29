"""Column expressions: keys, measurement parsing and run-hour arithmetic."""
