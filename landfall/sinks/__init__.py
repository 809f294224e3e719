"""Sinks for writing data to the lake and registering it in the catalog."""
