"""Column expressions: field checks and conversions, row hashes, date rules."""
