"""Structured Streaming jobs, sources and sinks for web traffic."""
