"""Structured Streaming jobs that keep landed data and its monitoring up to date."""
