"""Column expressions for headings, tokens, dump records and thresholds."""
