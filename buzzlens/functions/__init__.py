"""Column expressions: null tokens, parsing, ratios, text rules and token encryption."""
