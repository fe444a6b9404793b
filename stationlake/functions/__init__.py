"""Column expressions for lenient parsing, range validation and distance calculations."""
