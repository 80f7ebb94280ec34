"""Column expressions shared by the operators (parsing, vectors, formatting)."""
