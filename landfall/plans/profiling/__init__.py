"""Data profiling statistics for tuning table reads, partitioning and sizing."""
