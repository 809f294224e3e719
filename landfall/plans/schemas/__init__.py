"""Column types, schema changes and foreign keys of the source databases."""
