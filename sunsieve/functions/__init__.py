"""Column expressions for the text, numbers and timestamps in plant data."""
