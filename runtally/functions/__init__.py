"""Column expressions: date validation and keys, month-name parsing."""
