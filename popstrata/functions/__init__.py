"""Column expressions for parsing and normalizing raw values."""
