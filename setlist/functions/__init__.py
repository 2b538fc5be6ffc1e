"""Column expressions: text normalisation, derived features, credit parsing."""
