"""Data sources, sinks and table storage."""
