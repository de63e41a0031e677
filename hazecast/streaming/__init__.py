"""Structured Streaming jobs over the live sensor and weather feeds."""
