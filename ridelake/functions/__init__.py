"""Column expressions: derived trip fields, calendar parts and parsing."""
