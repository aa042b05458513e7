"""Column expressions for parsing text, numbers, dates and delimited lines in source data."""
