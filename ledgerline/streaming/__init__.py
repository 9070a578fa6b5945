"""Structured Streaming jobs over a landing folder of snapshot files."""
