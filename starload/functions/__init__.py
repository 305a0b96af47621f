"""Column expressions: money measures, date keys and parts, casts and text checks."""
