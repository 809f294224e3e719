"""Lifecycle management for landed data: publishing, rollback and erasure."""
