"""Column expressions: text cleaning, value parsing and business measures."""
