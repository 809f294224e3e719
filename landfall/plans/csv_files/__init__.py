"""Lossless CSV serialization and repair of lossy CSV files."""
