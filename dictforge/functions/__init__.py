"""Column expressions: keys, sentinels, identifiers and type-mapping rules."""
