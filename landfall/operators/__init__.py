"""Reusable DataFrame and lake operators used to build the jobs in ``plans``."""
