"""Column expressions for money, dates and JSON values."""
