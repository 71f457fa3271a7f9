"""Column expressions: text, time, zones, result codes, HTML and delimited records."""
