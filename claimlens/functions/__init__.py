"""Column expressions: exact rounding, currency text, rule-based labels."""
