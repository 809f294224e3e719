"""Daily snapshot retention and historical analysis."""
