"""Column expressions: business rules, exact arithmetic, text comparison and CSV fields."""
