"""Column expressions: calendar parts, missing-value rules, object keys, CSV text."""
