"""Data quality checks for landed tables."""
