"""Column expressions for IDs, names and the raw text fields of public records."""
