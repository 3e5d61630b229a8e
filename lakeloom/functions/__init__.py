"""Column expressions for CSV parsing, type validation, code normalization and graph property values."""
