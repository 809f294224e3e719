"""Streaming ingestion and monitoring."""
