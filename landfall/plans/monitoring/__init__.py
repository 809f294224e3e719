"""Health monitoring for extraction jobs, based on run history, logs and bucket listings."""
