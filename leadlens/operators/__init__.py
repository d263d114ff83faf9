"""Table operators, grouped by domain."""
