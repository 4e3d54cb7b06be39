"""Column expressions for the export's encodings."""
