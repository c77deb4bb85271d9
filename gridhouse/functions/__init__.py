"""Column expressions: strict casts, text normalisation and value parsing."""
