"""Column functions: service dates, UTC text, text normalization, records."""
