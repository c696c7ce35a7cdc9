"""Column expressions: CSV tokenizing, strict value formats, time helpers."""
