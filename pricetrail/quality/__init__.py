"""Data quality checks for issues that lenient parsing, left joins and insert-only loads would otherwise hide."""
