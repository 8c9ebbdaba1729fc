"""Column expressions shared by the operators (parsing, bands, labels, text keys)."""
