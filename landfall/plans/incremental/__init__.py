"""Incremental loads that process only new or changed data."""
