"""Column expressions: label coercion, seeded draws, guarded arithmetic."""
